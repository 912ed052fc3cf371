"""Approximate jobs stay within their stated error of exact DuckDB answers."""

import math

import duckdb
import pytest

from helpers import duckdb_frame
from walletscope.operators.sketches import approx_percent_rank
from walletscope.plans import estimates

DISTINCT_SUCCESS = """
WITH rows AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020)
SELECT * FROM rows WHERE status_id = 1
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return str(data_root / request.param)


def test_monthly_distinct_customers_within_five_percent(spark, tables_dir):
    exact = duckdb_frame(f"""
        WITH rows AS ({DISTINCT_SUCCESS})
        SELECT year(r.transaction_time) AS year, month(r.transaction_time) AS month,
               s.transaction_type, count(DISTINCT r.customer_id) AS n
        FROM rows r LEFT JOIN dim_scenario s USING (scenario_id)
        WHERE r.customer_id IS NOT NULL GROUP BY ALL""", tables_dir)
    want = {(r.year, r.month, r.transaction_type): r.n for r in exact.itertuples()}
    got = {(r.year, r.month, r.transaction_type): r.approx_customers
           for r in estimates.approx_monthly_distinct_customers(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_spend_quantiles_rank_error(spark, tables_dir):
    rows = duckdb_frame(f"""
        WITH rows AS ({DISTINCT_SUCCESS})
        SELECT s.transaction_type, r.charged_amount
        FROM rows r LEFT JOIN dim_scenario s USING (scenario_id)
        WHERE r.charged_amount IS NOT NULL""", tables_dir)
    groups = {}
    for t, v in rows.itertuples(index=False):
        groups.setdefault(None if t is None or (isinstance(t, float) and math.isnan(t)) else t,
                          []).append(int(v))
    got = estimates.approx_spend_quantiles(spark, tables_dir).collect()
    assert len(got) == 5 * len(groups)
    for r in got:
        values = sorted(groups[r.transaction_type])
        n = len(values)
        assert r.n == n
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert positions, r
        assert min(abs(p - target) for p in positions) <= 0.01 * n, (r, target)


def test_frequent_scenarios(spark, tables_dir):
    counts = duckdb_frame("""
        WITH rows AS (SELECT * FROM fact_transaction_2019 UNION ALL
                      SELECT * FROM fact_transaction_2020)
        SELECT scenario_id, count(*) AS c FROM rows
        WHERE status_id = 1 AND scenario_id IS NOT NULL GROUP BY ALL""", tables_dir)
    total = int(counts.c.sum())
    true = dict(zip(counts.scenario_id.astype(int), counts.c.astype(int)))
    got = estimates.frequent_scenarios_approx(spark, tables_dir).collect()
    reported = {r.scenario_id for r in got}
    for r in got:
        assert r.total_rows == total
        assert abs(r.approx_count - true[r.scenario_id]) <= 0.001 * total
        assert true[r.scenario_id] >= 0.009 * total
        assert math.isclose(r.share, r.approx_count / total)
    for sid, c in true.items():
        if c >= 0.011 * total:
            assert sid in reported


def _check_ranks(got, values):
    """``got`` maps key -> (value, estimate); ``values`` is every value (one per key)."""
    ordered = sorted(values)
    n = len(ordered)
    by_value = {}
    for value, est in got.values():
        less = sum(1 for v in ordered if v < value)
        exact = 0.0 if n == 1 else less / (n - 1)
        assert abs(est - exact) <= 0.01, (value, est, exact)
        by_value.setdefault(value, set()).add(est)
    assert all(len(s) == 1 for s in by_value.values())
    pairs = sorted((v, next(iter(s))) for v, s in by_value.items())
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


def test_customer_percent_rank(spark, tables_dir):
    got = {r.customer_id: (r.total_amount, r.pct_rank)
           for r in estimates.approx_customer_percent_rank(spark, tables_dir).collect()}
    totals = duckdb_frame(f"""
        WITH rows AS ({DISTINCT_SUCCESS})
        SELECT customer_id, sum(charged_amount) AS total FROM rows
        WHERE customer_id IS NOT NULL AND charged_amount IS NOT NULL GROUP BY ALL""",
                          tables_dir)
    want = dict(zip(totals.customer_id.astype(int), totals.total.astype(int)))
    assert {k: v[0] for k, v in got.items()} == want
    _check_ranks(got, list(want.values()))


@pytest.mark.parametrize("values", [
    [5], [3, 3], [1, 2], [7, 7, 7, 1], list(range(-50, 50)) + [10**12] * 30,
    [i * i for i in range(500)],
])
def test_percent_rank_small_and_tied_inputs(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v long")
    got = {r.k: (r.v, r.p) for r in approx_percent_rank(df, "v", "p").collect()}
    _check_ranks(got, values)
