"""Jobs over fact tables without rows."""

import pyarrow.parquet as pq
import pytest

from walletscope.plans.catalog import JOBS

SIZES = {"monthly_figures_refresh": 0, "failed_payment_recovery": 0, "cross_sell_offers": 0, "campaign_performance": 0,
         "rfm_segment_monthly_snapshot": 0, "suspected_double_charges": 0, "transaction_risk_features": 0,
         "spend_level_shifts": 0, "drilldown_totals": 0, "load_drift_report": 8, "active_customers_any_period": 300}


@pytest.fixture(scope="module")
def empty_dir(sf_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("dim_scenario", "dim_status", "dim_platform", "dim_payment_channel"):
        (folder / f"{name}.parquet").symlink_to(f"{sf_dir}/{name}.parquet")
    for year in (2019, 2020):
        schema = pq.read_schema(f"{sf_dir}/fact_transaction_{year}.parquet")
        pq.write_table(schema.empty_table(), str(folder / f"fact_transaction_{year}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", SIZES)
def test_number_of_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).count() == SIZES[name]
