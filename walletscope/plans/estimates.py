"""Approximate dashboard figures: monthly distinct customers, amount quantiles,
frequent scenarios and customers' spend percentiles.

Each job takes ``(spark, tables_dir)``. The estimates come from mergeable
sketches that are combined map-side, so a job costs one scan plus a shuffle of
small partial states, whatever the number of rows or customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.operators.sketches import (
    approx_percent_rank, approx_quantiles_long, distinct_counts)
from walletscope.plans.rows import fact_rows, with_scenario
from walletscope.sources.tables import WalletTables, wallet_query

# Quantiles of the amount report.
SPEND_QUANTILES = [0.25, 0.5, 0.75, 0.95, 0.99]
# Scenarios carrying at least this share of successful transactions are reported.
FREQUENT_SHARE = 0.01


@wallet_query
def approx_monthly_distinct_customers(tables: WalletTables) -> DataFrame:
    """Estimated distinct successful customers per month and transaction type.

    Repeated rows cannot change a distinct count, so the yearly tables are
    stacked without de-duplication and no whole-row shuffle is needed. Small
    groups are counted exactly (see ``distinct_counts``).
    """
    rows = fact_rows(tables, distinct=False).where(F.col("customer_id").isNotNull())
    rows = with_scenario(tables, rows, ["transaction_type"])
    t = F.col("transaction_time")
    rows = rows.select(F.year(t).alias("year"), F.month(t).alias("month"), "transaction_type",
                       "customer_id")
    return distinct_counts(rows, ["year", "month", "transaction_type"], "customer_id",
                           "approx_customers")


@wallet_query
def approx_spend_quantiles(tables: WalletTables) -> DataFrame:
    """Estimated quartiles, 95th and 99th percentiles of successful amounts per type."""
    rows = fact_rows(tables).where(F.col("charged_amount").isNotNull())
    rows = with_scenario(tables, rows, ["transaction_type"])
    return approx_quantiles_long(rows, ["transaction_type"], "charged_amount", SPEND_QUANTILES)


@wallet_query
def frequent_scenarios_approx(tables: WalletTables) -> DataFrame:
    """Scenarios with at least 1% of successful transactions (repeats counted), in one pass.

    Scenario ids come from a dimension, so the per-scenario counts are a small
    partial state per task: the grouped count is exact at the cost of a sketch.
    The grand total is a sum over that small grouped table.
    """
    rows = fact_rows(tables, distinct=False).where(F.col("scenario_id").isNotNull())
    counts = rows.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("approx_count"))
    with_total = counts.withColumn(
        "total_rows", F.sum("approx_count").over(Window.partitionBy()).cast("long"))
    return (with_total.where(F.col("approx_count") >= F.lit(FREQUENT_SHARE) * F.col("total_rows"))
            .select("scenario_id", "approx_count",
                    (F.col("approx_count") / F.col("total_rows")).alias("share"), "total_rows"))


@wallet_query
def approx_customer_percent_rank(tables: WalletTables) -> DataFrame:
    """Each spending customer's exact total and estimated percentile among all of them."""
    rows = fact_rows(tables).where(F.col("customer_id").isNotNull()
                                   & F.col("charged_amount").isNotNull())
    totals = rows.groupBy("customer_id").agg(F.sum("charged_amount").alias("total_amount"))
    # The totals are read twice (cut points, then ranks); cut the lineage once.
    totals = totals.checkpoint(eager=True)
    return approx_percent_rank(totals, "total_amount", "pct_rank").select(
        "customer_id", "total_amount", "pct_rank")


ESTIMATES = {
    "approx_monthly_distinct_customers": approx_monthly_distinct_customers,
    "approx_spend_quantiles": approx_spend_quantiles,
    "frequent_scenarios_approx": frequent_scenarios_approx,
    "approx_customer_percent_rank": approx_customer_percent_rank,
}
