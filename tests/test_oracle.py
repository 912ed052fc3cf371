"""Each job with a DuckDB formulation returns the same rows at sf0.01."""

import pytest

from helpers import assert_same_rows, duckdb_frame
from walletscope.plans.catalog import JOBS, ORDERED
from walletscope.plans.sql import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, sf_dir, name):
    expected = duckdb_frame(ORACLES[name], sf_dir)
    got = JOBS[name](spark, sf_dir)
    assert_same_rows(got, expected, ordered=name in ORDERED)
