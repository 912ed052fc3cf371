"""Monthly figures kept in a stored table and brought up to date by each load.

A load replaces transactions by id, so it can restate months that were already reported. Only
the months whose successful transactions it changes are computed again and written; all others
keep the rows they have. A load whose figures are already stored is not applied twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions.calendar import month_start
from walletscope.plans.rows import is_success, with_scenario
from walletscope.session import work_path
from walletscope.sources.outputs import input_fingerprint
from walletscope.sources.tables import FACT_COLUMNS, WalletTables, wallet_query
from walletscope.streaming.store import KeyedLog

GROUP = ["month", "transaction_type", "category"]
FIGURES = ["num_trans", "num_customers", "total_amount"]
REPORTED = ["reported_trans", "reported_amount"]


def monthly_figures(tables: WalletTables, rows: DataFrame) -> DataFrame:
    """Successful transactions, customers and amount per month, transaction type and category."""
    labelled = with_scenario(tables, rows.where(is_success()), ["transaction_type", "category"])
    return labelled.groupBy(month_start("transaction_time").alias("month"), *GROUP[1:]).agg(
        F.count(F.lit(1)).alias("num_trans"),
        F.count_distinct("customer_id").alias("num_customers"),
        F.coalesce(F.sum("charged_amount"), F.lit(0)).alias("total_amount"))


def compared_figures(tables: WalletTables, before: DataFrame, load: DataFrame) -> DataFrame:
    """Figures after ``load`` per month, transaction type and category, and whether it ``changed`` the group.

    A group changes if the load adds, removes or restates one of its successful rows. Repeated rows
    count once on both sides. All rows are dealt out by transaction id once: that brings together equal
    rows as well as a transaction and those that replace it.
    """
    sides = before.select(*FACT_COLUMNS, F.lit(0).alias("_load")).unionByName(
        load.select(*FACT_COLUMNS, F.lit(1).alias("_load")))
    rows = sides.repartition("transaction_id").groupBy(*FACT_COLUMNS).agg(
        F.max(1 - F.col("_load")).alias("_old"), F.max("_load").alias("_new"))
    replaced = F.col("transaction_id").isNotNull() & (F.max("_new").over(Window.partitionBy("transaction_id")) == 1)
    rows = rows.withColumn("_removed", F.when(replaced, F.col("_old")).otherwise(0))
    times = F.col("_old") - F.col("_removed") + F.col("_new")
    rows = rows.where(is_success()).withColumn("_times", times)
    return with_scenario(tables, rows, ["transaction_type", "category"]).groupBy(
        month_start("transaction_time").alias("month"), *GROUP[1:]).agg(
        F.sum("_times").alias("num_trans"),
        F.count_distinct(F.when(F.col("_times") > 0, F.col("customer_id"))).alias("num_customers"),
        F.coalesce(F.sum(F.col("charged_amount") * F.col("_times")), F.lit(0)).alias("total_amount"),
        F.max(F.col("_removed") != F.col("_new")).alias("changed"))


class MonthlyFigures:
    """The stored figures: every load appends the months it changes, the latest rows of a month count."""

    COLUMNS = [*GROUP, *FIGURES, *REPORTED]

    def __init__(self, tables: WalletTables, path: str):
        self.tables = tables
        self.log = KeyedLog(tables.spark, path, ["month"])

    def start(self, rows: DataFrame) -> None:
        """Store the figures of the first transactions (load 0)."""
        if not self.log.has_batch(0):
            first = monthly_figures(self.tables, rows)
            self.log.append(first.select("*", F.col("num_trans").alias("reported_trans"),
                                         F.col("total_amount").alias("reported_amount")), 0)

    def apply(self, before: DataFrame, load: DataFrame, number: int) -> list[dt.date]:
        """Bring the figures up to date for load ``number``; returns the months written.

        ``before`` holds the transactions before the load. The figures a changed month
        had until now become its reported ones.
        """
        if self.log.has_batch(number):
            return []
        # One row for each month and pair of labels, whatever the number of transactions.
        figures = compared_figures(self.tables, before, load).checkpoint()
        months = sorted(r.month for r in figures.where("changed and month is not null").select("month").distinct().collect())
        if not months:
            return []
        new = figures.where(F.col("month").isin(months))
        old = self.table().where(F.col("month").isin(months))
        zero = F.lit(0).cast("long")
        sides = new.select(*GROUP, *FIGURES, *(zero.alias(c) for c in REPORTED)).unionByName(old.select(
            *GROUP, *(zero.alias(c) for c in FIGURES), F.col("num_trans").alias("reported_trans"),
            F.col("total_amount").alias("reported_amount")))
        both = sides.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in [*FIGURES, *REPORTED]))
        self.log.append(both.where("num_trans > 0 or reported_trans > 0"), number)
        return months

    def table(self) -> DataFrame:
        """The figures as the loads so far leave them."""
        return self.log.current_groups(self.COLUMNS)


@wallet_query
def monthly_figures_refresh(tables: WalletTables, output_dir: str | None = None) -> DataFrame:
    """Monthly figures after the 2020 load, beside those reported before it.

    The figures of the 2019 transactions are stored first, then the 2020 load is applied to
    them. A rerun after a stop goes on with the load that is not stored yet.
    """
    root = output_dir or work_path(tables.spark, "monthly_figures", input_fingerprint(
        tables.fact_2019, input_fingerprint(tables.fact_2020), input_fingerprint(tables.scenario)))
    figures = MonthlyFigures(tables, root)
    figures.start(tables.fact_2019.select(*FACT_COLUMNS).repartition("transaction_id").distinct())
    figures.apply(tables.fact_2019, tables.fact_2020, 1)
    return figures.table()


REFRESH = {"monthly_figures_refresh": monthly_figures_refresh}
