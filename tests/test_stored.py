"""Stored daily sketches answer any period within 2% of the exact number of customers."""

import datetime as dt

import pytest

from helpers import duckdb_frame
from walletscope.plans.catalog import JOBS
from walletscope.plans.stored import (
    DIMENSIONS, active_customers, daily_active_customers, drilldown_levels, with_first_cells)
from walletscope.sources.tables import load_wallet_tables

COUNT = """SELECT count(DISTINCT customer_id) AS n
           FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)
           WHERE status_id = 1 AND CAST(transaction_time AS DATE) BETWEEN '{}' AND '{}'"""


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_every_period_of_months(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    rows = JOBS["active_customers_any_period"](spark, tables_dir).collect()
    assert len(rows) == len({(r.first_month, r.last_month) for r in rows}) == 300
    for row in rows[::23]:
        last = (row.last_month + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)
        exact = duckdb_frame(COUNT.format(row.first_month, last), tables_dir)["n"][0]
        assert abs(row.approx_customers - exact) <= 0.02 * exact


def test_periods_of_any_days(spark, sf_dir):
    days = daily_active_customers(load_wallet_tables(spark, sf_dir))
    periods = [("2019-03-05", "2019-03-05"), ("2019-01-31", "2019-04-01"), ("2019-02-01", "2020-02-29"), ("2030-01-01", "2030-03-01")]
    periods = [tuple(map(dt.date.fromisoformat, p)) for p in periods]
    found = active_customers(days, spark.createDataFrame(periods, "first_day date, last_day date")).collect()
    assert len(found) == len(periods)
    for row in found:
        exact = duckdb_frame(COUNT.format(row.first_day, row.last_day), sf_dir)["n"][0]
        assert abs(row.approx_customers - exact) <= 0.02 * exact


def test_marked_cells_count_each_customer_once_at_every_level(spark):
    may, june = dt.date(2019, 5, 1), dt.date(2019, 6, 1)
    rows = [(may, "Payment", "Billing", "ios", "card", 1), (june, "Payment", "Billing", "ios", "card", 1),
            (may, "Payment", "Game", None, "card", 1), (may, "Payment", None, None, "card", 1),
            (may, None, None, "ios", None, 2), (june, "Payment", "Billing", "ios", "card", 2),
            (may, "Payment", "Billing", "web", "bank", None)]
    levels = drilldown_levels()
    cells = spark.createDataFrame(rows, "month date, transaction_type string, category string, "
                                        "payment_platform string, payment_method string, customer_id long")
    marked = with_first_cells(cells, levels).collect()
    assert len(marked) == len(rows)
    for i, level in enumerate(levels):
        at = [DIMENSIONS.index(name) for name in level]
        got, want = {}, {}
        for r in marked:
            key = tuple(r[name] for name in level)
            got[key] = got.get(key, 0) + r[f"_first{i}"]
        for row in rows:
            want.setdefault(tuple(row[k] for k in at), set()).update({row[5]} - {None})
        assert got == {key: len(customers) for key, customers in want.items()}, level
