"""Small stored summaries that dashboards read instead of the transactions."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions.calendar import month_start
from walletscope.plans.rows import fact_rows
from walletscope.session import work_path
from walletscope.sources.outputs import input_fingerprint, write_committed
from walletscope.sources.tables import WalletTables, wallet_query

#: Size of a day's sketch as a power of two: 64 KB at most, and a standard error of 0.4% after merging.
SKETCH_BITS = 16
DIMENSIONS = ["month", "transaction_type", "category", "payment_platform", "payment_method"]


def _stored(tables: WalletTables, df: DataFrame, job: str, output_dir: str | None) -> DataFrame:
    """``df``, written once for the same input, as the stored table of a job."""
    state = input_fingerprint(df, job)
    return write_committed(df, output_dir or work_path(tables.spark, job, state), job, state)


def daily_active_customers(tables: WalletTables, output_dir: str | None = None) -> DataFrame:
    """The stored table (day, customers): one sketch of the active customers of each day."""
    rows = fact_rows(tables, distinct=False, where=F.col("customer_id").isNotNull())
    days = rows.groupBy(F.to_date("transaction_time").alias("day")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))
    return _stored(tables, days, "daily_active_customers", output_dir)


def active_customers(days: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (first_day, last_day, both included) with the estimated number of distinct customers.

    ``days`` is the stored table. Whole months are merged once and then shared by all periods,
    so a period of years reads some dozen sketches.
    """
    days = days.where("day is not null")
    months = days.groupBy(month_start("day").alias("day")).agg(F.hll_union_agg("customers").alias("customers"))
    parts = days.select(F.lit("day").alias("grain"), "day", "customers").unionByName(
        months.select(F.lit("month").alias("grain"), "day", "customers"))
    every_day = F.explode(F.sequence("first_day", "last_day")).alias("_day")
    month = F.trunc("_day", "month")
    whole = (month >= F.col("first_day")) & (F.last_day("_day") <= F.col("last_day"))
    needed = periods.select("first_day", "last_day", every_day).select(
        "first_day", "last_day", F.when(whole, "month").otherwise("day").alias("grain"),
        F.when(whole, month).otherwise(F.col("_day")).alias("day")).distinct()
    return needed.join(parts, ["grain", "day"], "left").groupBy("first_day", "last_day").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("approx_customers"))


@wallet_query
def active_customers_any_period(tables: WalletTables, output_dir: str | None = None) -> DataFrame:
    """Distinct active customers of every period of whole months within 2019-2020, within 2%."""
    last = dt.date(2020, 12, 1)
    step = F.expr("interval 1 month")
    first_months = tables.spark.range(1).select(
        F.explode(F.sequence(F.lit(dt.date(2019, 1, 1)), F.lit(last), step)).alias("first_day"))
    periods = first_months.select("first_day", F.explode(F.sequence("first_day", F.lit(last), step)).alias("month"))
    periods = periods.select("first_day", F.last_day("month").alias("last_day"))
    return active_customers(daily_active_customers(tables, output_dir), periods).select(
        F.col("first_day").alias("first_month"), F.trunc("last_day", "month").alias("last_month"), "approx_customers")


def drilldown_levels() -> list[list[str]]:
    """Every choice of dimensions; a category is chosen only together with its transaction type."""
    levels: list[list[str]] = [[]]
    for name in DIMENSIONS:
        levels += [[*level, name] for level in levels if name != "category" or "transaction_type" in level]
    return levels


def level_orders(levels: list[list[str]]) -> list[tuple[tuple[str, ...], list[int]]]:
    """Orders of the dimensions such that each level is the start of one, with the numbers of its levels."""
    found, left = [], {frozenset(level): i for i, level in enumerate(levels)}
    while left:
        def starts(order: tuple[str, ...]) -> list[frozenset]:
            return [s for n in range(len(order) + 1) if (s := frozenset(order[:n])) in left]
        best = max(permutations(DIMENSIONS), key=lambda order: len(starts(order)))
        found.append((best, [left.pop(s) for s in starts(best)]))
    return found


def with_first_cells(cells: DataFrame, levels: list[list[str]]) -> DataFrame:
    """``cells`` (one row per customer and finest combination) with a column ``_first<i>`` for each level.

    It is 1 in one cell of each customer and combination of that level, else 0, so its sum over any
    cells of a combination counts customers. In the order of a level's dimensions these cells are
    those that differ from the one before, so levels that start one order share a sort.
    """
    known = F.col("customer_id").isNotNull()
    cells = cells.repartition("customer_id")
    for order, numbers in level_orders(levels):
        before = F.lag(F.struct(*order)).over(Window.partitionBy("customer_id").orderBy(*order))
        cells = cells.withColumn("_before", before)
        same = {i: F.col("_before").isNotNull() for i in numbers}
        for i in numbers:
            for name in levels[i]:
                same[i] = same[i] & F.col(name).eqNullSafe(F.col(f"_before.{name}"))
        cells = cells.withColumns({f"_first{i}": (known & ~same[i]).cast("int") for i in numbers}).drop("_before")
    return cells


@wallet_query
def drilldown_totals(tables: WalletTables, output_dir: str | None = None) -> DataFrame:
    """Successful transactions, customers and amount at every level of month, scenario, device and funding.

    Transactions are first summed up for each customer and finest combination. Marks on these cells
    let customers be added up like amounts, so all levels are built from the totals of the finest one.
    The totals are written to a stored table and read back.
    """
    rows = fact_rows(tables)
    for dim, key, labels in [("dim_scenario", "scenario_id", DIMENSIONS[1:3]), ("dim_platform", "platform_id", DIMENSIONS[3:4]),
                             ("dim_payment_channel", "payment_channel_id", DIMENSIONS[4:])]:
        rows = rows.join(tables.small(dim).select(key, *labels), key, "left")
    cells = rows.withColumn("month", month_start("transaction_time")).groupBy(*DIMENSIONS, "customer_id").agg(
        F.count(F.lit(1)).alias("trans"), F.sum(F.coalesce("charged_amount", F.lit(0))).alias("amount"))
    levels = drilldown_levels()
    sums = ["trans", "amount", *(f"_first{i}" for i in range(len(levels)))]
    finest = with_first_cells(cells, levels).groupBy(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in sums])
    totals = finest.groupingSets([[F.col(name) for name in level] for level in levels], *DIMENSIONS).agg(
        F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in DIMENSIONS)).alias("grouped_by"),
        *[F.sum(c).alias(c) for c in sums])
    customers = F.coalesce(*[F.when(F.col("grouped_by") == ",".join(level), F.col(f"_first{i}"))
                             for i, level in enumerate(levels)])
    totals = totals.withColumns({"num_trans": F.col("trans"), "num_customers": customers, "total_amount": F.col("amount")})
    totals = totals.select("grouped_by", *DIMENSIONS, "num_trans", "num_customers", "total_amount")
    return _stored(tables, totals, "drilldown_totals", output_dir)


STORED = {"active_customers_any_period": active_customers_any_period, "drilldown_totals": drilldown_totals}
