"""Jobs on time spans and ties, over made-up rows that are dense enough to meet every boundary, and the odd tables."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, duckdb_frame
from walletscope.plans.catalog import JOBS
from walletscope.plans.sql import oracle_queries
from walletscope.sources.tables import FACT_COLUMNS

NAMES = ["failed_payment_recovery", "suspected_double_charges", "campaign_performance", "cross_sell_offers",
         "monthly_figures_refresh", "drilldown_totals", "load_drift_report",
         "transaction_risk_features"]


@pytest.fixture(scope="module")
def dense_dir(sf_dir, tmp_path_factory):
    """Few customers, scenarios, amounts and promotions, at times a whole number of five minutes or hours apart."""
    folder, rng = tmp_path_factory.mktemp("dense"), random.Random(10)
    for name in ("dim_scenario", "dim_status", "dim_platform", "dim_payment_channel"):
        (folder / f"{name}.parquet").symlink_to(f"{sf_dir}/{name}.parquet")
    scenarios = pq.read_table(f"{sf_dir}/dim_scenario.parquet").to_pylist()
    payments = [s["scenario_id"] for s in scenarios if s["transaction_type"] == "Payment"]
    schema = pa.schema([(c, pa.int64()) for c in FACT_COLUMNS[:-1]] + [("transaction_time", pa.timestamp("us"))])
    for year, first_id in ((2019, 0), (2020, 1_000)):
        rows = []
        for i in range(1_500):
            start = dt.datetime(year, rng.choice([1, 1, 2, 11]), rng.choice([1, 2, 28]))
            when = start + dt.timedelta(minutes=rng.choice([5 * rng.randrange(12), 60 * rng.randrange(24), 720]))
            rows.append((first_id + rng.randrange(1_200), rng.choice([1, 1, 1, 2, 3, *range(4, 15), None]),
                         rng.choice([*payments[:3], rng.choice(payments), None]), 1, rng.choice([None, None, 7, 8, 9]), 1,
                         rng.choice([1, 1, 1, 2, 3]), 100, rng.choice([None, 0, 10]), rng.choice([100, 100, 90, 0, -5, None]), when))
        rows += rng.choices(rows, k=50)
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema),
                       str(folder / f"fact_transaction_{year}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", NAMES)
def test_dense_rows_equal_the_sql(spark, dense_dir, name):
    expected = duckdb_frame(oracle_queries()[name], dense_dir)
    assert len(expected) > 1
    assert_same_rows(JOBS[name](spark, dense_dir), expected)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables_equal_the_sql(spark, data_root, name):
    folder = str(data_root / "odd")
    assert_same_rows(JOBS[name](spark, folder), duckdb_frame(oracle_queries()[name], folder))
