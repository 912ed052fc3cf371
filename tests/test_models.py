"""Steady-state shares, the stratified sample and the forecast, checked against
brute-force computations of the same definitions."""

import math

import numpy as np
import pytest

from helpers import duckdb_frame
from walletscope.plans import forecasts, samples
from walletscope.plans.sql import oracle_queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return str(data_root / request.param)


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_steady_state_solves_the_damped_chain(spark, tables_dir):
    counts = duckdb_frame(oracle_queries()["category_transitions"], tables_dir)
    triples = [(_none(a), _none(b), int(c)) for a, b, c in counts.itertuples(index=False)]
    states = sorted({t[0] for t in triples} | {t[1] for t in triples},
                    key=lambda s: (s is not None, s))
    idx = {s: i for i, s in enumerate(states)}
    size = len(states)
    m = np.zeros((size, size))
    for a, b, c in triples:
        m[idx[a], idx[b]] += c
    rows = m.sum(axis=1)
    p = np.array([m[i] / rows[i] if rows[i] else np.full(size, 1 / size) for i in range(size)])
    # share = 0.15/S + 0.85 share P  <=>  share (I - 0.85 P) = 0.15/S
    exact = np.linalg.solve((np.eye(size) - 0.85 * p).T, np.full(size, 0.15 / size))
    got = {r.category: (r.share, r.share_rank)
           for r in forecasts.category_steady_state(spark, tables_dir).collect()}
    assert set(got) == set(states)
    for s in states:
        assert math.isclose(got[s][0], exact[idx[s]], rel_tol=1e-9, abs_tol=1e-12)
    order = sorted(states, key=lambda s: (-got[s][0], s is not None, s))
    assert [got[s][1] for s in order] == list(range(1, size + 1))
    assert math.isclose(sum(v[0] for v in got.values()), 1.0, rel_tol=1e-12)


def test_stationary_shares_edge_cases():
    assert forecasts.stationary_shares([]) == []
    # One state looping on itself keeps all the mass.
    assert forecasts.stationary_shares([("a", "a", 3)]) == [("a", 1.0)]
    # A state with no outgoing transitions spreads uniformly.
    shares = dict(forecasts.stationary_shares([(None, "b", 5)]))
    assert math.isclose(sum(shares.values()), 1.0)
    assert shares["b"] > shares[None]


STRATA_SQL = """
WITH rows AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020),
kept AS (SELECT r.*, s.transaction_type, s.category FROM rows r
         LEFT JOIN dim_scenario s USING (scenario_id)
         WHERE r.status_id = 1 AND r.customer_id IS NOT NULL),
firsts AS (SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id
           ORDER BY transaction_time, transaction_id, category ASC NULLS FIRST) AS rn
           FROM kept WHERE transaction_type = 'Payment')
SELECT customer_id, category AS stratum FROM firsts WHERE rn = 1
"""
KEPT_SQL = """
WITH rows AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020)
SELECT * FROM rows WHERE status_id = 1 AND customer_id IS NOT NULL
"""


def test_stratified_sample_laws(spark, tables_dir):
    strata = duckdb_frame(STRATA_SQL, tables_dir)
    stratum_of = {int(c): _none(s) for c, s in strata.itertuples(index=False)}
    sizes = {}
    for s in stratum_of.values():
        sizes[s] = sizes.get(s, 0) + 1
    kept = duckdb_frame(KEPT_SQL, tables_dir)
    rows_per_customer = kept.groupby("customer_id").size().to_dict()

    got = samples.stratified_customer_sample(spark, tables_dir).collect()
    again = samples.stratified_customer_sample(spark, tables_dir).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, again), key=repr)

    chosen = {}
    for r in got:
        assert stratum_of[r.customer_id] == r.stratum
        chosen.setdefault(r.customer_id, []).append(r)
    for c, rs in chosen.items():
        assert len(rs) == rows_per_customer[c]
    per_stratum = {}
    for c in chosen:
        per_stratum[stratum_of[c]] = per_stratum.get(stratum_of[c], 0) + 1
    for s, m in sizes.items():
        assert per_stratum.get(s, 0) == max(1, (m + 50) // 100), (s, m)

    other = samples.stratified_customer_sample.on_tables(
        samples.load_wallet_tables(spark, tables_dir), seed=7).select("customer_id").distinct()
    assert {r.customer_id for r in other.collect()} != set(chosen) or len(sizes) == len(chosen)


def test_sample_size_rounding(spark):
    df = spark.createDataFrame([(m,) for m in [1, 49, 50, 149, 150, 151, 250, 1000]], "m long")
    got = [r.k for r in df.select(samples.sample_size(df.m).alias("k")).collect()]
    assert got == [1, 1, 1, 1, 2, 2, 3, 10]


def test_stratified_sample_takes_the_smallest_hashes(spark, tables_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    tables = samples.load_wallet_tables(spark, tables_dir)
    rows = samples.fact_rows(tables).where(F.col("customer_id").isNotNull())
    labelled = samples.with_scenario(tables, rows, ["transaction_type", "category"])
    strata = samples.customer_strata(labelled).checkpoint()
    got = {tuple(r) for r in samples.stratified_sample(strata, 11, spark).collect()}
    # Brute force: one full window per stratum over every customer.
    keyed = strata.withColumn("_u", samples.uniform_hash("customer_id", 11))
    per = Window.partitionBy("stratum")
    ranked = (keyed.withColumn("_k", samples.sample_size(F.count(F.lit(1)).over(per)))
              .withColumn("_r", F.row_number().over(per.orderBy("_u", "customer_id"))))
    want = {tuple(r) for r in ranked.where(F.col("_r") <= F.col("_k"))
            .select("customer_id", "stratum").collect()}
    assert got == want
