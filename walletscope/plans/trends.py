"""Volume, mix and growth over time: daily to monthly trends, shares by channel,
platform and status, failure rates, promotions and discounts.

Each job takes ``(spark, tables_dir)``. Jobs over 2019-2020 stack both yearly
tables and keep identical whole rows once, unless only distinct counts are
taken (repeats cannot change those, so the de-duplication shuffle is skipped).
Windows here run over already aggregated periods (a few hundred rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions.arithmetic import ratio
from walletscope.functions.calendar import epoch_day, in_years, month_index, month_start
from walletscope.operators.profiling import binned_histogram, share_of_total
from walletscope.operators.timeseries import (
    component_pivot, component_share, index_to_base, period_columns, period_trend, running_total)
from walletscope.functions.text import percent_text
from walletscope.plans.rows import PAYMENT, fact_rows, is_payment, with_scenario
from walletscope.sources.tables import WalletTables, wallet_query

# Charged-amount bands of single payments, upper bound included, and the overflow band.
AMOUNT_BAND_BOUNDS = [10_000, 100_000, 1_000_000, 10_000_000]
AMOUNT_BAND_LABELS = ["<=10K", "10K-100K", "100K-1M", "1M-10M", ">10M"]
# Platforms shown side by side in the monthly platform pivot.
PLATFORM_COLUMNS = {"android_trans": "Android App", "ios_trans": "iOS App",
                    "web_trans": "Web Browser"}



def _payments(tables: WalletTables, labels=("category",), **kw) -> DataFrame:
    rows = fact_rows(tables, scenario=is_payment(), **kw)
    return with_scenario(tables, rows, list(labels)) if labels else rows


def _with_dim(tables: WalletTables, df: DataFrame, dim: str, key: str, label: str) -> DataFrame:
    return df.join(tables.small(dim).select(key, label), key, "left")


@wallet_query
def transaction_amount_histogram(tables: WalletTables) -> DataFrame:
    """Number and value of successful 2019 payments per charged-amount band."""
    rows = fact_rows(tables, years=(2019,), distinct=False, scenario=is_payment())
    return binned_histogram(rows, "charged_amount", AMOUNT_BAND_BOUNDS, AMOUNT_BAND_LABELS,
                            {"num_trans": F.count("transaction_id"),
                             "total_amount": F.sum("charged_amount")},
                            label_name="amount_band")


@wallet_query
def payment_channel_share(tables: WalletTables) -> DataFrame:
    """Successful 2019 payments by funding method: count, share of all and amount."""
    rows = fact_rows(tables, years=(2019,), distinct=False, scenario=is_payment())
    rows = _with_dim(tables, rows, "dim_payment_channel", "payment_channel_id", "payment_method")
    grouped = rows.groupBy("payment_method").agg(
        F.count("transaction_id").alias("num_trans"),
        F.sum("charged_amount").alias("total_amount"))
    return (grouped.withColumn("total_num_trans", F.sum("num_trans").over(Window.partitionBy()))
            .select("payment_method", "num_trans", "total_num_trans",
                    percent_text("num_trans", "total_num_trans").alias("pct"), "total_amount")
            .orderBy(F.desc("num_trans"), F.asc_nulls_first("payment_method")))


@wallet_query
def platform_share(tables: WalletTables) -> DataFrame:
    """Successful transactions of 2019-2020 by device platform: count, customers, share."""
    rows = _with_dim(tables, fact_rows(tables), "dim_platform", "platform_id", "payment_platform")
    grouped = rows.groupBy("payment_platform").agg(
        F.count("transaction_id").alias("num_trans"),
        F.count_distinct("customer_id").alias("num_customers"))
    return grouped.withColumn(
        "share", ratio("num_trans", F.sum("num_trans").over(Window.partitionBy())))


@wallet_query
def status_breakdown_monthly(tables: WalletTables) -> DataFrame:
    """Monthly count and share of transactions by result status, all statuses."""
    rows = _with_dim(tables, fact_rows(tables, success=None), "dim_status", "status_id",
                     "status_description")
    grouped = period_trend(rows, "transaction_time", "month",
                           {"num_trans": F.count("transaction_id")}, by=["status_description"])
    return (grouped.withColumn("share", ratio(
        "num_trans", F.sum("num_trans").over(Window.partitionBy("year", "month"))))
        .orderBy("year", "month", F.desc("num_trans"), F.asc_nulls_first("status_description")))


def _category_months(tables: WalletTables) -> DataFrame:
    return period_trend(_payments(tables), "transaction_time", "month",
                        {"num_trans": F.count("transaction_id")}, by=["category"])


@wallet_query
def month_over_month_growth(tables: WalletTables) -> DataFrame:
    """Monthly successful payments per category against the previous calendar month."""
    monthly = _category_months(tables).withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    prev = monthly.select(F.col("category").alias("_pc"), (F.col("_m") + 1).alias("_pm"),
                          F.col("num_trans").alias("prev_num_trans"))
    joined = monthly.join(prev, monthly["category"].eqNullSafe(prev["_pc"])
                          & (monthly["_m"] == prev["_pm"]), "left")
    return (joined.select("category", "year", "month", "num_trans", "prev_num_trans",
                          (ratio("num_trans", "prev_num_trans") - 1).alias("growth_rate"))
            .orderBy(F.asc_nulls_first("category"), "year", "month"))


@wallet_query
def year_over_year_growth(tables: WalletTables) -> DataFrame:
    """Successful payments per category and calendar month, 2020 against 2019 (by time)."""
    rows = _payments(tables, time_years=(2019, 2020))
    year = F.year("transaction_time")
    grouped = rows.groupBy("category", F.month("transaction_time").alias("month")).agg(
        F.count(F.when(year == 2019, 1)).alias("trans_2019"),
        F.count(F.when(year == 2020, 1)).alias("trans_2020"))
    return (grouped.withColumn("growth_rate", ratio("trans_2020", "trans_2019") - 1)
            .orderBy(F.asc_nulls_first("category"), "month"))


def daily_counts(rows: DataFrame) -> DataFrame:
    """Rows per calendar date present, with the date's day number."""
    return (rows.groupBy(F.to_date("transaction_time").alias("date"))
            .agg(F.count("transaction_id").alias("num_trans"))
            .withColumn("_day", epoch_day("date")))


@wallet_query
def moving_average_7d(tables: WalletTables) -> DataFrame:
    """Daily successful transactions and their trailing seven-calendar-day average.

    Empty days count as 0; days before the first date present are not counted.
    """
    daily = daily_counts(fact_rows(tables))
    w7 = Window.orderBy("_day").rangeBetween(-6, 0)
    first = F.min("_day").over(Window.partitionBy())
    days = F.least(F.lit(7), F.col("_day") - first + 1)
    return (daily.withColumn("avg_7d", F.sum("num_trans").over(w7) / days)
            .select("date", "num_trans", "avg_7d").orderBy("date"))


def _failure_counts(df: DataFrame, keys) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count("transaction_id").alias("num_trans"),
                 F.count(F.when(F.col("status_id") != 1, 1)).alias("num_failed"))
            .withColumn("failure_rate", ratio("num_failed", "num_trans")))


@wallet_query
def failure_rate_by_scenario(tables: WalletTables) -> DataFrame:
    """Attempts, failures and failure rate for each scenario over 2019-2020."""
    counts = _failure_counts(fact_rows(tables, success=None), ["scenario_id"])
    return (with_scenario(tables, counts)
            .select("scenario_id", "transaction_type", "category", "sub_category",
                    "num_trans", "num_failed", "failure_rate")
            .orderBy(F.desc("num_trans"), F.asc_nulls_first("scenario_id")))


@wallet_query
def failure_rate_by_platform_channel(tables: WalletTables) -> DataFrame:
    """Attempts, failures and failure rate per device platform and funding method."""
    rows = fact_rows(tables, success=None)
    counts = _failure_counts(rows, ["platform_id", "payment_channel_id"])
    labelled = _with_dim(tables, counts, "dim_platform", "platform_id", "payment_platform")
    labelled = _with_dim(tables, labelled, "dim_payment_channel", "payment_channel_id",
                         "payment_method")
    # Unknown ids share the NULL label, so their counts are summed together.
    return (labelled.groupBy("payment_platform", "payment_method")
            .agg(F.sum("num_trans").alias("num_trans"), F.sum("num_failed").alias("num_failed"))
            .withColumn("failure_rate", ratio("num_failed", "num_trans")))


@wallet_query
def promotion_uptake_monthly(tables: WalletTables) -> DataFrame:
    """Monthly share of successful payments with a promotion and the discount given."""
    promoted = F.col("promotion_id").isNotNull()
    grouped = period_trend(_payments(tables, labels=()), "transaction_time", "month", {
        "num_payments": F.count("transaction_id"),
        "num_promoted": F.count(F.when(promoted, 1)),
        "total_discount": F.coalesce(F.sum(F.when(promoted, F.col("discount_value"))), F.lit(0)),
        "num_promotions": F.count_distinct("promotion_id"),
    })
    return (grouped.withColumn("promoted_share", ratio("num_promoted", "num_payments"))
            .select("year", "month", "num_payments", "num_promoted", "promoted_share",
                    F.col("total_discount").cast("long").alias("total_discount"),
                    "num_promotions")
            .orderBy("year", "month"))


@wallet_query
def discount_summary_by_category(tables: WalletTables) -> DataFrame:
    """List price, discount and charged totals and discount rate per payment category."""
    grouped = _payments(tables).groupBy("category").agg(
        F.sum("original_price").alias("total_original"),
        F.coalesce(F.sum(F.coalesce("discount_value", F.lit(0))), F.lit(0)).alias("total_discount"),
        F.sum("charged_amount").alias("total_charged"))
    return (grouped.withColumn("discount_rate", ratio("total_discount", "total_original"))
            .orderBy(F.desc_nulls_last("total_charged"), F.asc_nulls_first("category")))


@wallet_query
def hourly_weekday_heatmap(tables: WalletTables) -> DataFrame:
    """Successful transactions by weekday (1 = Sunday) and hour of day over 2019-2020."""
    return (fact_rows(tables)
            .groupBy(F.dayofweek("transaction_time").alias("weekday"),
                     F.hour("transaction_time").alias("hour"))
            .agg(F.count("transaction_id").alias("num_trans"),
                 F.count_distinct("customer_id").alias("num_customers"))
            .orderBy("weekday", "hour"))


@wallet_query
def weekly_type_trend(tables: WalletTables) -> DataFrame:
    """Weekly successful transactions, customers and amount per transaction type."""
    rows = with_scenario(tables, fact_rows(tables), ["transaction_type"])
    return (period_trend(rows, "transaction_time", "week", {
        "num_trans": F.count("transaction_id"),
        "num_customers": F.count_distinct("customer_id"),
        "total_amount": F.sum("charged_amount")}, by=["transaction_type"])
        .orderBy("year", "week", F.asc_nulls_first("transaction_type")))


@wallet_query
def daily_transaction_counts(tables: WalletTables) -> DataFrame:
    """Daily successful transactions, customers and amount over 2019-2020."""
    return (period_trend(fact_rows(tables), "transaction_time", "day", {
        "num_trans": F.count("transaction_id"),
        "num_customers": F.count_distinct("customer_id"),
        "total_amount": F.sum("charged_amount")}).orderBy("date"))


@wallet_query
def category_spend_index(tables: WalletTables) -> DataFrame:
    """Monthly payment amount per category against the category's first month present."""
    monthly = period_trend(_payments(tables), "transaction_time", "month",
                           {"total_amount": F.sum("charged_amount")}, by=["category"])
    indexed = index_to_base(monthly, "total_amount", ["year", "month"], "base_amount",
                            partition_by=["category"])
    return (indexed.withColumn("index_change", ratio("total_amount", "base_amount") - 1)
            .select("category", "year", "month", "total_amount", "base_amount", "index_change")
            .orderBy(F.asc_nulls_first("category"), "year", "month"))


@wallet_query
def monthly_cumulative_spend(tables: WalletTables) -> DataFrame:
    """Monthly successful payment amount and its running total within each year."""
    monthly = period_trend(_payments(tables, labels=()), "transaction_time", "month",
                           {"total_amount": F.coalesce(F.sum("charged_amount"), F.lit(0))})
    return (running_total(monthly, "total_amount", ["month"], "cumulative_amount",
                          reset_by=["year"]).orderBy("year", "month"))


@wallet_query
def platform_monthly_pivot(tables: WalletTables) -> DataFrame:
    """Monthly successful transactions on Android, iOS and web and their share of all."""
    rows = _with_dim(tables, fact_rows(tables), "dim_platform", "platform_id", "payment_platform")
    pivot = rows.groupBy(*period_columns("transaction_time", "month")).agg(
        *[F.count(F.when(F.col("payment_platform") == v, 1)).alias(name)
          for name, v in PLATFORM_COLUMNS.items()],
        F.count("transaction_id").alias("total_trans"))
    known = F.col("android_trans") + F.col("ios_trans") + F.col("web_trans")
    shares = {"android_trans": "android_share", "ios_trans": "ios_share", "web_trans": "web_share",
              "other_trans": "other_share"}
    pivot = pivot.withColumn("other_trans", F.col("total_trans") - known)
    return (component_share(pivot, shares, "total_trans")
            .select("year", "month", "android_trans", "ios_trans", "web_trans", "other_trans",
                    "total_trans", "android_share", "ios_share", "web_share")
            .orderBy("year", "month"))


def _active_customers(tables: WalletTables) -> DataFrame:
    # Only distinct customers are counted, so repeats need no de-duplication.
    return fact_rows(tables, distinct=False).where(F.col("customer_id").isNotNull())


@wallet_query
def dau_mau_stickiness(tables: WalletTables) -> DataFrame:
    """Per month: average daily active customers, monthly active customers and their ratio."""
    rows = _active_customers(tables)
    daily = (rows.groupBy(F.to_date("transaction_time").alias("date"))
             .agg(F.count_distinct("customer_id").alias("dau")))
    dau = daily.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("dau").alias("_dau_sum"), F.max(F.dayofmonth(F.last_day("date"))).alias("_days"))
    mau = period_trend(rows, "transaction_time", "month",
                       {"mau": F.count_distinct("customer_id")})
    avg_dau = F.col("_dau_sum") / F.col("_days")
    return (mau.join(dau, ["year", "month"])
            .select("year", "month", "mau", avg_dau.alias("avg_dau"),
                    (avg_dau / F.col("mau")).alias("stickiness"))
            .orderBy("year", "month"))


@wallet_query
def rolling_30d_active_users(tables: WalletTables) -> DataFrame:
    """For each active date, distinct customers active on it and in the 30 days ending on it.

    Exact without expanding each activity to 30 dates: per customer, the dates it
    counts on form a union of 30-day intervals. Each active date extends that
    union by the part not already covered by the previous active date, so each
    customer contributes disjoint intervals. A difference array over dates (a
    few hundred rows) then gives every date's count.
    """
    days = (_active_customers(tables)
            .select("customer_id", epoch_day("transaction_time").alias("day")).distinct())
    prev = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    spans = (days.withColumn("_prev", prev)
             .withColumn("_start", F.when(F.col("_prev").isNull(), F.col("day"))
                         .otherwise(F.greatest(F.col("day"), F.col("_prev") + 30)))
             .withColumn("_end", F.col("day") + 30))
    deltas = (spans.select(F.col("_start").alias("_d"), F.lit(1).alias("_delta"))
              .unionByName(spans.select(F.col("_end").alias("_d"), F.lit(-1).alias("_delta")))
              .groupBy("_d").agg(F.sum("_delta").alias("_delta")))
    daily = days.groupBy("day").agg(F.count("customer_id").alias("daily_customers"))
    timeline = (deltas.join(daily, deltas["_d"] == daily["day"], "full")
                .select(F.coalesce("_d", "day").alias("_d"), "_delta", "daily_customers"))
    active = F.sum(F.coalesce("_delta", F.lit(0))).over(
        Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, 0))
    return (timeline.withColumn("active_30d", active)
            .where(F.col("daily_customers").isNotNull())
            .select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("_d").cast("int"))
                    .alias("date"), "daily_customers", F.col("active_30d").cast("long"))
            .orderBy("date"))


TRENDS = {
    "transaction_amount_histogram": transaction_amount_histogram,
    "payment_channel_share": payment_channel_share,
    "platform_share": platform_share,
    "status_breakdown_monthly": status_breakdown_monthly,
    "month_over_month_growth": month_over_month_growth,
    "year_over_year_growth": year_over_year_growth,
    "moving_average_7d": moving_average_7d,
    "failure_rate_by_scenario": failure_rate_by_scenario,
    "failure_rate_by_platform_channel": failure_rate_by_platform_channel,
    "promotion_uptake_monthly": promotion_uptake_monthly,
    "discount_summary_by_category": discount_summary_by_category,
    "hourly_weekday_heatmap": hourly_weekday_heatmap,
    "weekly_type_trend": weekly_type_trend,
    "daily_transaction_counts": daily_transaction_counts,
    "category_spend_index": category_spend_index,
    "monthly_cumulative_spend": monthly_cumulative_spend,
    "platform_monthly_pivot": platform_monthly_pivot,
    "dau_mau_stickiness": dau_mau_stickiness,
    "rolling_30d_active_users": rolling_30d_active_users,
}
