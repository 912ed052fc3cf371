"""Row selections shared by the wallet jobs.

Filters are applied before any de-duplication so that they reach the Parquet
scans, and dimension filters are semi-joins against a checked-small dimension,
so only qualifying rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.functions.calendar import in_years
from walletscope.operators.combine import stack_periods
from walletscope.sources.tables import FACT_COLUMNS, SUCCESS_STATUS, WalletTables

SCENARIO_LABELS = ["transaction_type", "category", "sub_category"]
PAYMENT = "Payment"
TELCO_CARD = "Telco Card"
BILLING = "Billing"
# The utility sub-categories of the Billing reports, in report column order.
UTILITIES = ["Electricity", "Internet", "Water"]


def is_payment() -> Column:
    """The scenario's transaction type is exactly Payment."""
    return F.col("transaction_type") == PAYMENT


def is_success() -> Column:
    return F.col("status_id") == SUCCESS_STATUS


def scenario_keys(tables: WalletTables, condition: Column) -> DataFrame:
    """Scenario ids whose labels satisfy ``condition`` (exact text comparison)."""
    return tables.small("dim_scenario").where(condition).select("scenario_id")


def with_scenario(tables: WalletTables, df: DataFrame,
                  labels: Sequence[str] = tuple(SCENARIO_LABELS)) -> DataFrame:
    """Attach scenario labels, keeping unmatched rows with NULL labels."""
    dim = tables.small("dim_scenario").select("scenario_id", *labels)
    return df.join(dim, "scenario_id", "left")


def fact_rows(tables: WalletTables, years: Sequence[int] = (2019, 2020), distinct: bool = True,
              success: bool | None = True, scenario: Column | None = None,
              time_years: tuple[int, int] | None = None,
              where: Column | None = None) -> DataFrame:
    """Rows of the yearly tables, filtered, then optionally with whole-row repeats kept once.

    ``success`` keeps status 1 (True), every other status (False) or all (None);
    ``scenario`` keeps rows whose scenario labels satisfy it; ``time_years`` keeps
    rows whose time lies in that inclusive year range. The filters are
    row-local, so filtering before de-duplicating gives the same rows.
    """
    frames = []
    for year in years:
        df = tables.fact(year).select(*FACT_COLUMNS)
        if success is True:
            df = df.where(is_success())
        elif success is False:
            df = df.where(~is_success())
        if time_years is not None:
            df = df.where(in_years("transaction_time", *time_years))
        if where is not None:
            df = df.where(where)
        if scenario is not None:
            df = df.join(scenario_keys(tables, scenario), "scenario_id", "left_semi")
        frames.append(df)
    return stack_periods(*frames, distinct=distinct)


def payments_2019(tables: WalletTables, labels: Sequence[str] = ("category",)) -> DataFrame:
    """Successful 2019-table rows of type exactly Payment (repeats counted), with labels."""
    rows = fact_rows(tables, years=(2019,), distinct=False,
                     scenario=F.col("transaction_type") == PAYMENT)
    return with_scenario(tables, rows, labels) if labels else rows


def merged_rows(tables: WalletTables, scenario: Column | None = None, where: Column | None = None) -> DataFrame:
    """Distinct rows of both years after the 2020 load: an id in it has only the rows it has there.

    ``scenario`` and ``where`` keep rows as in :func:`fact_rows`. They are applied before rows
    are compared; only the ids of the whole 2020 table decide which 2019 rows are replaced.
    """
    def kept(year: int) -> DataFrame:
        rows = fact_rows(tables, years=(year,), distinct=False, success=None, scenario=scenario, where=where)
        # Dealt out by id once, for the comparison of whole rows and for the join. Few rows repeat, so
        # comparing them before that would only fill memory.
        return rows.repartition("transaction_id").distinct()

    loaded = tables.fact_2020.select("transaction_id").distinct()
    return kept(2019).join(loaded, "transaction_id", "left_anti").select(*FACT_COLUMNS).unionByName(
        kept(2020).select(*FACT_COLUMNS))
