"""How far the values of one load differ from those of another, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscope.functions.arithmetic import ratio
from walletscope.operators.ranking import totals_before
from walletscope.plans.quality import tagged_rows
from walletscope.sources.tables import WalletTables, wallet_query

IDS = ["scenario_id", "payment_channel_id", "promotion_id", "platform_id", "status_id"]
AMOUNTS = ["original_price", "discount_value", "charged_amount"]


def value_counts(tables: WalletTables) -> DataFrame:
    """(column_name, value, old, new): rows of the 2019 and the 2020 table that hold each value, NULL included."""
    columns = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in IDS + AMOUNTS)))
    return tagged_rows(tables).select("table_year", columns).groupBy("column_name", "value").agg(
        F.count_if(F.col("table_year") == 2019).alias("old"), F.count_if(F.col("table_year") == 2020).alias("new"))


@wallet_query
def load_drift_report(tables: WalletTables) -> DataFrame:
    """Per column: shares of NULL in both loads, values new in 2020, and the distance between the loads.

    The distance is half the sum of the differences in share for ids, and the largest difference
    between the cumulative shares for amounts. Both lie between 0 (alike) and 1.
    """
    counts = value_counts(tables).checkpoint()
    known = F.col("value").isNotNull()
    columns = counts.groupBy("column_name").agg(
        F.sum("old").alias("_old_rows"), F.sum("new").alias("_new_rows"),
        F.sum(F.when(known, F.col("old")).otherwise(0)).alias("_old"), F.sum(F.when(known, F.col("new")).otherwise(0)).alias("_new"),
        F.count_if(known & (F.col("new") > 0) & (F.col("old") == 0)).alias("new_values"))
    names = tables.spark.createDataFrame([(c,) for c in IDS + AMOUNTS], "column_name string")
    columns = names.join(columns, "column_name", "left").checkpoint()  # eight rows
    apart = F.abs(ratio("old", "_old") - ratio("new", "_new"))
    ids = counts.where(known & F.col("column_name").isin(IDS)).join(F.broadcast(columns), "column_name").groupBy(
        "column_name").agg((F.sum(apart) / 2).alias("distance"))
    amounts = counts.where(known & F.col("column_name").isin(AMOUNTS))
    upto = totals_before(amounts, ["column_name"], "value", ["old", "new"]).select(
        "column_name", (F.col("old_before") + F.col("old")).alias("old"), (F.col("new_before") + F.col("new")).alias("new"))
    amounts = upto.join(F.broadcast(columns), "column_name").groupBy("column_name").agg(F.max(apart).alias("distance"))
    return columns.join(ids.unionByName(amounts), "column_name", "left").select(
        "column_name", (1 - ratio("_old", "_old_rows")).alias("null_share_2019"),
        (1 - ratio("_new", "_new_rows")).alias("null_share_2020"),
        F.coalesce("new_values", F.lit(0)).alias("new_values"), "distance")


DRIFT = {"load_drift_report": load_drift_report}
