"""Spend concentration against a brute-force sort, and newer customer jobs on odd tables."""

import math

import numpy as np
import pytest

from helpers import assert_same_rows, duckdb_frame
from walletscope.operators.ranking import concentration
from walletscope.plans.catalog import JOBS
from walletscope.plans.sql import oracle_queries

FRACTIONS = [0.01, 0.1, 0.2, 0.5, 1.0]
NAMES = ["p1", "p10", "p20", "p50", "p100"]


def brute_force(values):
    x = np.sort(np.array([v for v in values if v is not None], dtype=float))
    n, total = len(x), x.sum() if len(x) else 0.0
    if n == 0 or total == 0:
        return n, None, [None] * len(FRACTIONS)
    desc = x[::-1]
    shares = [desc[:math.ceil(p * n)].sum() / total for p in FRACTIONS]
    gini = 2.0 * (np.arange(1, n + 1) * x).sum() / (n * total) - (n + 1) / n
    return n, gini, shares


CASES = {
    "ties and nulls": [5, 5, 5, 1, None, 9, 9, 0, 3, None, 5],
    "all equal": [7] * 13,
    "single": [42],
    "empty": [None, None],
    "spread": [int(v) for v in np.random.default_rng(7).pareto(1.5, 3000) * 1000],
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_concentration_matches_sorted_values(spark, case):
    values = CASES[case]
    df = spark.createDataFrame([(v,) for v in values], "spend long")
    row = concentration(df, "spend", FRACTIONS, NAMES, ranges=16).collect()[0]
    n, gini, shares = brute_force(values)
    assert row.num_entities == n
    for name, want in zip(NAMES, shares):
        got = row[name]
        assert (got is None) == (want is None), (name, got, want)
        if want is not None:
            assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12), (name, got, want)
    if gini is None:
        assert row.gini is None
    else:
        assert math.isclose(row.gini, gini, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("name", ["spend_concentration", "time_to_second_payment",
                                  "weekly_cohort_retention", "platform_switching",
                                  "promotion_first_payment_retention"])
def test_new_customer_jobs_on_odd_tables(spark, data_root, name):
    tables_dir = str(data_root / "odd")
    expected = duckdb_frame(oracle_queries()[name], tables_dir)
    assert_same_rows(JOBS[name](spark, tables_dir), expected, ordered=True)
