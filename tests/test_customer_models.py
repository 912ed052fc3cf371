"""Model jobs keep the laws of their definitions, checked against brute-force
computations over the same tables."""

import math

import numpy as np
import pandas as pd
import pytest

from helpers import duckdb_frame
from walletscope.operators.clustering import lloyd_refine
from walletscope.plans import models

UNIQUE_SUCCESS = """
WITH rows AS (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020)
SELECT r.*, s.transaction_type, s.category FROM rows r LEFT JOIN dim_scenario s USING (scenario_id)
WHERE r.status_id = 1 AND r.customer_id IS NOT NULL
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return str(data_root / request.param)


def _auc(scores, labels) -> float:
    """Probability that a random positive outscores a random negative (ties half)."""
    s = pd.Series(scores).rank(method="average").to_numpy()
    y = np.asarray(labels)
    pos, neg = int((y == 1).sum()), int((y == 0).sum())
    return (s[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_refinement_reaches_a_fixed_point_from_poor_centers(spark):
    rng = np.random.default_rng(3)
    blobs = np.concatenate([rng.normal(c, 0.3, size=(40, 2)) for c in [(0, 0), (5, 5), (0, 5)]])
    points = spark.createDataFrame(pd.DataFrame(blobs, columns=["a", "b"]))
    # All three starting centers in one corner: one cluster starts empty.
    centers = lloyd_refine(points, ["a", "b"], [[0.0, 0.0], [0.01, 0.0], [0.02, 0.0]])
    assert len(centers) == 3
    c = np.array(centers)
    assign = ((blobs[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
    for k in range(3):
        assert np.allclose(blobs[assign == k].mean(axis=0), c[k])


def test_refinement_with_fewer_distinct_points_than_clusters(spark):
    points = spark.createDataFrame(pd.DataFrame({"a": [1.0, 1.0, 2.0], "b": [0.0, 0.0, 0.0]}))
    centers = lloyd_refine(points, ["a", "b"], [[1.0, 0.0], [1.5, 0.0], [2.0, 0.0], [9.0, 9.0]])
    assert sorted(map(tuple, centers)) == [(1.0, 0.0), (2.0, 0.0)]


def test_churn_labels_and_ranking(spark, tables_dir):
    rows = duckdb_frame(f"""
        WITH u AS ({UNIQUE_SUCCESS})
        SELECT customer_id,
               max(CASE WHEN year(transaction_time) = 2020 THEN 1 ELSE 0 END) AS seen_2020,
               date_diff('day', max(CASE WHEN year(transaction_time) = 2019
                                      THEN CAST(transaction_time AS DATE) END),
                         DATE '2019-12-31') AS recency
        FROM u GROUP BY customer_id
        HAVING max(CASE WHEN year(transaction_time) = 2019 THEN 1 ELSE 0 END) = 1""",
                        tables_dir)
    test = rows[rows.customer_id % 5 == 0]
    want = dict(zip(test.customer_id.astype("int64"), 1 - test.seen_2020.astype(int)))
    got = models.churn_propensity_model(spark, tables_dir).toPandas()
    assert list(got.columns) == ["customer_id", "label", "churn_probability"]
    assert dict(zip(got.customer_id, got.label)) == want
    assert got.churn_probability.between(0, 1).all()
    recency = dict(zip(test.customer_id.astype("int64"), test.recency))
    baseline = _auc([recency[c] for c in got.customer_id], got.label)
    assert _auc(got.churn_probability, got.label) >= baseline - 0.01


def test_lifetime_value_covers_every_payer_with_their_last_year(spark, tables_dir):
    want = duckdb_frame(f"""
        WITH u AS ({UNIQUE_SUCCESS}), p AS (
            SELECT * FROM u WHERE transaction_type = 'Payment'
              AND transaction_time >= TIMESTAMP '2019-01-01'
              AND transaction_time < TIMESTAMP '2021-01-01')
        SELECT customer_id,
               date_diff('day', max(CAST(transaction_time AS DATE)), DATE '2020-12-31')
                   AS recency_days,
               count(*) FILTER (WHERE year(transaction_time) = 2020) AS num_payments,
               coalesce(sum(charged_amount) FILTER (WHERE year(transaction_time) = 2020), 0)
                   AS spend
        FROM p GROUP BY customer_id""", tables_dir)
    got = models.customer_lifetime_value(spark, tables_dir).toPandas()
    assert list(got.columns) == models.CLV_COLUMNS
    assert got.customer_id.is_unique
    merged = want.merge(got, on="customer_id", suffixes=("_want", ""))
    assert len(merged) == len(want) == len(got)
    for c in ["recency_days", "num_payments", "spend"]:
        assert (merged[c] == merged[f"{c}_want"]).all(), c
    predicted = got.predicted_spend_next_year
    assert predicted.map(math.isfinite).all() and (predicted >= 0).all()
    # Customers who spent more last year are predicted to spend more next year.
    assert np.corrcoef(np.log1p(got.spend), np.log1p(predicted))[0, 1] > 0.5
