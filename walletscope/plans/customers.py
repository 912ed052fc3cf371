"""Customer-level jobs: profiles, RFM scores and migration, cohorts, churn and
reactivation, first payments, category sequences, spend ranks and anomalies.

Each job takes ``(spark, tables_dir)``. Per-customer windows never run over raw
rows of a customer: rows are first reduced to (customer, day) or (customer,
month), or split by (customer, day), so one very active account cannot pull a
large share of all rows into a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions.arithmetic import ratio
from walletscope.functions.calendar import (
    epoch_day, epoch_micros, in_years, month_diff, month_start)
from walletscope.operators.cohorts import cohort_retention, entity_months
from walletscope.operators.profiling import band_index, band_label, entity_profile
from walletscope.operators.ranking import concentration, exact_percent_rank
from walletscope.operators.sequences import (
    bursts_within, consecutive_transitions, top_k_per_group)
from walletscope.plans.reports import (
    RFM_AS_OF, payer_profiles_2019, rfm_table, score_rfm)
from walletscope.plans.rows import PAYMENT, TELCO_CARD, fact_rows, is_payment, with_scenario
from walletscope.sources.tables import WalletTables, wallet_query

TRANSACTION_TYPES = {"num_payment": "Payment", "num_topup": "Top-up",
                     "num_transfer": "Transfer", "num_withdrawal": "Withdrawal",
                     "num_refund": "Refund"}
CHURN_AS_OF = dt.date(2020, 12, 31)
CHURN_INACTIVE_DAYS = 90


def _payments(tables: WalletTables, labels=("category",), known_customer=True,
              distinct: bool = True) -> DataFrame:
    rows = fact_rows(tables, distinct=distinct, scenario=is_payment())
    if known_customer:
        rows = rows.where(F.col("customer_id").isNotNull())
    return with_scenario(tables, rows, list(labels)) if labels else rows


def _known_customers(tables: WalletTables, distinct: bool = True) -> DataFrame:
    return fact_rows(tables, distinct=distinct).where(F.col("customer_id").isNotNull())


def payer_profile_table(tables: WalletTables) -> DataFrame:
    """One profile row per paying customer of 2019-2020 (NULL customer a group)."""
    rows = _payments(tables, known_customer=False)
    return entity_profile(
        rows, "customer_id", counts={"num_trans": "transaction_id"},
        distincts={"num_scen": "scenario_id", "num_category": "category"},
        sums={"total_amount": "charged_amount"}, mins={"first_time": "transaction_time"},
        maxs={"last_time": "transaction_time"}, grain=["scenario_id", "category"])


def write_customer_table(df: DataFrame, path: str) -> DataFrame:
    """Write a customer-keyed table clustered by customer into ``path`` and read it back.

    Spark chooses the number of files by size, so later lookups by customer read few of them.
    """
    df.hint("rebalance", "customer_id").write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@wallet_query
def payer_profiles(tables: WalletTables, output_path: str | None = None) -> DataFrame:
    """Profiles of paying customers, written as a customer table.

    Without ``output_path`` a fresh folder under the shared working folder is used.
    """
    from walletscope.session import fresh_work_path

    spark = tables.spark
    path = output_path or fresh_work_path(spark, "payer_profiles")
    return write_customer_table(payer_profile_table(tables), path)


@wallet_query
def rfm_customer_metrics(tables: WalletTables) -> DataFrame:
    """Recency, frequency and monetary of each Telco Card payer as of 2020-12-31."""
    return rfm_table(tables).select("customer_id", "recency", "frequency", "monetary")


RFM_SCORE_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r_rank", "f_rank",
                     "m_rank", "r_tier", "f_tier", "m_tier", "rfm_score", "segment"]


@wallet_query
def rfm_customer_scores(tables: WalletTables) -> DataFrame:
    """Per Telco Card payer: percent ranks, tiers, score and named segment."""
    return score_rfm(rfm_table(tables)).select(*RFM_SCORE_COLUMNS)


@wallet_query
def rfm_segment_migration(tables: WalletTables) -> DataFrame:
    """How Telco Card payers moved between segments from the end of 2019 to the end of 2020."""
    before = score_rfm(rfm_table(tables, as_of=dt.date(2019, 12, 31),
                                 before=dt.date(2020, 1, 1)))
    after = score_rfm(rfm_table(tables, as_of=RFM_AS_OF))
    b = before.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("segment").alias("segment_2019"))
    a = after.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("segment").alias("segment_2020"))
    moved = a.join(b, "customer_id", "full").select(
        F.coalesce("segment_2019", F.lit("absent")).alias("segment_2019"),
        F.coalesce("segment_2020", F.lit("absent")).alias("segment_2020"), "customer_id")
    return moved.groupBy("segment_2019", "segment_2020").agg(
        F.count("customer_id").alias("num_customers"))


@wallet_query
def active_day_distribution(tables: WalletTables) -> DataFrame:
    """Telco Card payers by the number of distinct days they paid on over 2019-2020."""
    # Repeated rows share their day, so they need no removal.
    rows = fact_rows(tables, distinct=False, scenario=F.col("sub_category") == TELCO_CARD)
    days = rows.groupBy("customer_id").agg(
        F.count_distinct(F.to_date("transaction_time")).alias("frequency"))
    return (days.groupBy("frequency").agg(F.count("customer_id").alias("num_customers"))
            .orderBy("frequency"))


@wallet_query
def top_spenders(tables: WalletTables) -> DataFrame:
    """The ten customers with the largest successful payment amount over 2019-2020."""
    totals = _payments(tables, labels=()).groupBy("customer_id").agg(
        F.sum("charged_amount").alias("total_amount"),
        F.count("transaction_id").alias("num_trans"))
    top = totals.orderBy(F.desc_nulls_last("total_amount"), F.asc("customer_id")).limit(10)
    # Ten rows at most: numbering them in one window is free.
    position = F.row_number().over(
        Window.orderBy(F.desc_nulls_last("total_amount"), F.asc("customer_id")))
    return (top.withColumn("position", position.cast("int"))
            .select("position", "customer_id", "total_amount", "num_trans").orderBy("position"))


@wallet_query
def customer_spend_percentile(tables: WalletTables) -> DataFrame:
    """Exact percent rank and decile of every 2019 paying customer's total spend."""
    totals = payer_profiles_2019(tables).select("customer_id", "total_amount").checkpoint()
    ranked = exact_percent_rank(totals, "total_amount", "pct_rank")
    decile = F.least(F.floor(F.col("pct_rank") * 10).cast("int") + 1, F.lit(10))
    return ranked.select("customer_id", "total_amount", "pct_rank", decile.alias("decile"))


@wallet_query
def customer_monthly_activity(tables: WalletTables) -> DataFrame:
    """Per customer and month: transactions, payments, active days and payment amount."""
    rows = with_scenario(tables, _known_customers(tables), ["transaction_type"])
    pay = F.col("transaction_type") == PAYMENT
    return rows.groupBy("customer_id", F.year("transaction_time").alias("year"),
                        F.month("transaction_time").alias("month")).agg(
        F.count("transaction_id").alias("num_trans"),
        F.count(F.when(pay, 1)).alias("num_payments"),
        F.count_distinct(F.to_date("transaction_time")).alias("active_days"),
        F.sum(F.when(pay, F.col("charged_amount"))).alias("payment_amount"))


@wallet_query
def customer_lifetime_summary(tables: WalletTables) -> DataFrame:
    """Per customer: first and last activity, tenure, active months, transactions, spend."""
    rows = with_scenario(tables, _known_customers(tables), ["transaction_type"])
    pay = F.col("transaction_type") == PAYMENT
    agg = rows.groupBy("customer_id").agg(
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
        F.count_distinct(month_start("transaction_time")).alias("active_months"),
        F.count("transaction_id").alias("num_trans"),
        F.sum(F.when(pay, F.col("charged_amount"))).alias("payment_amount"))
    tenure = F.datediff(F.to_date("last_time"), F.to_date("first_time"))
    return agg.select("customer_id", "first_time", "last_time", tenure.alias("tenure_days"),
                      "active_months", "num_trans", "payment_amount")


@wallet_query
def churned_customers(tables: WalletTables) -> DataFrame:
    """Paying customers with no successful payment in the 90 days up to 2020-12-31."""
    last = _payments(tables, labels=(), distinct=False).groupBy("customer_id").agg(
        F.max(F.to_date("transaction_time")).alias("last_payment_date"))
    inactive = F.datediff(F.lit(CHURN_AS_OF), F.col("last_payment_date"))
    return (last.withColumn("days_inactive", inactive)
            .where(F.col("days_inactive") > CHURN_INACTIVE_DAYS))


@wallet_query
def reactivated_customers(tables: WalletTables) -> DataFrame:
    """Returns after three or more whole calendar months without a successful transaction."""
    months = entity_months(_known_customers(tables, distinct=False), "customer_id",
                           "transaction_time")
    prev = F.lag("activity_month").over(
        Window.partitionBy("customer_id").orderBy("activity_month"))
    gaps = months.withColumn("_gap", month_diff(prev, F.col("activity_month")))
    return (gaps.where(F.col("_gap") >= 4)
            .select("customer_id", F.col("activity_month").alias("return_month"),
                    (F.col("_gap") - 1).cast("int").alias("months_inactive")))


@wallet_query
def customer_type_mix(tables: WalletTables) -> DataFrame:
    """Per customer, successful transactions of each transaction type side by side."""
    rows = with_scenario(tables, _known_customers(tables), ["transaction_type"])
    t = F.col("transaction_type")
    known = t.isin(list(TRANSACTION_TYPES.values()))
    return rows.groupBy("customer_id").agg(
        *[F.count(F.when(t == v, 1)).alias(name) for name, v in TRANSACTION_TYPES.items()],
        F.count(F.when(~known | t.isNull(), 1)).alias("num_other"))


def first_payments(tables: WalletTables) -> DataFrame:
    """Each customer's first successful payment (earliest time, then smallest id and scenario).

    A ``min_by`` aggregate: combined map-side, so no per-customer window is needed.
    """
    rows = _payments(tables, labels=("category", "sub_category"), distinct=False)
    order = F.struct(F.col("transaction_time"), F.col("transaction_id"),
                     F.col("scenario_id").isNull(), F.col("scenario_id"))
    first = F.min_by(F.struct("transaction_id", "transaction_time", "scenario_id", "category",
                              "sub_category", "charged_amount"), order)
    return rows.groupBy("customer_id").agg(first.alias("_f")).select("customer_id", "_f.*")


@wallet_query
def first_payment_scenario(tables: WalletTables) -> DataFrame:
    """Category and sub-category of customers' first successful payments."""
    return (first_payments(tables)
            .groupBy("category", "sub_category")
            .agg(F.count("customer_id").alias("num_customers"))
            .orderBy(F.desc("num_customers"), F.asc_nulls_first("category"),
                     F.asc_nulls_first("sub_category")))


@wallet_query
def top_customers_per_category(tables: WalletTables) -> DataFrame:
    """The three customers with the largest successful 2019 payment amount per category."""
    rows = fact_rows(tables, years=(2019,), distinct=False, scenario=is_payment())
    rows = with_scenario(tables, rows, ["category"]).where(
        F.col("customer_id").isNotNull() & F.col("category").isNotNull())
    totals = rows.groupBy("category", "customer_id").agg(
        F.sum("charged_amount").alias("total_amount"))
    top = top_k_per_group(totals, ["category"],
                          [F.desc_nulls_last("total_amount"), F.asc("customer_id")], 3,
                          spread_by="customer_id")
    return top.select("category", "position", "customer_id", "total_amount")


@wallet_query
def amount_anomalies(tables: WalletTables) -> DataFrame:
    """Successful payments above the customer's mean plus three standard deviations.

    Per-customer statistics are joined back to the rows; adaptive execution
    splits the join for a customer holding many rows.
    """
    rows = _payments(tables, labels=()).where(F.col("charged_amount").isNotNull())
    stats = (rows.groupBy("customer_id")
             .agg(F.count("charged_amount").alias("_n"),
                  F.avg("charged_amount").alias("customer_mean"),
                  F.stddev_pop("charged_amount").alias("customer_std"))
             .where(F.col("_n") >= 5).drop("_n"))
    joined = rows.join(stats.hint("rebalance"), "customer_id")
    return (joined.where(F.col("charged_amount")
                         > F.col("customer_mean") + 3 * F.col("customer_std"))
            .select("transaction_id", "customer_id", "transaction_time", "charged_amount",
                    "customer_mean", "customer_std"))


@wallet_query
def rapid_failure_bursts(tables: WalletTables) -> DataFrame:
    """Customers with three or more failed transactions within ten minutes."""
    failures = fact_rows(tables, success=False).where(F.col("customer_id").isNotNull())
    windows = bursts_within(failures, "customer_id", "transaction_time", 10 * 60 * 1_000_000)
    bursts = (windows.where(F.col("window_count") >= 3)
              .groupBy("customer_id")
              .agg(F.min("transaction_time").alias("first_burst_time"),
                   F.max("window_count").alias("max_failures_10min")))
    totals = failures.groupBy("customer_id").agg(F.count("transaction_id").alias("num_failed"))
    return bursts.join(totals, "customer_id").select(
        "customer_id", "first_burst_time", "max_failures_10min", "num_failed")


@wallet_query
def inter_payment_gap_distribution(tables: WalletTables) -> DataFrame:
    """Days between a customer's consecutive successful payment days over 2019-2020."""
    days = (_payments(tables, labels=(), distinct=False)
            .select("customer_id", epoch_day("transaction_time").alias("day")).distinct())
    gap = F.col("day") - F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = days.withColumn("gap_days", gap.cast("int")).where(F.col("gap_days").isNotNull())
    return (gaps.groupBy("gap_days")
            .agg(F.count("customer_id").alias("num_gaps"),
                 F.count_distinct("customer_id").alias("num_customers"))
            .orderBy("gap_days"))


# Top fractions of customers whose share of spend is reported, with their column names.
CONCENTRATION_TOP = {"top_1pct_share": 0.01, "top_10pct_share": 0.10, "top_20pct_share": 0.20}


@wallet_query
def spend_concentration(tables: WalletTables, years=(2019, 2020)) -> DataFrame:
    """Per year: how much of the successful payment amount the biggest payers hold.

    Customers are the known customers with a non-NULL yearly payment amount. The
    shares are those of the ceil(p * n) largest yearly amounts; ``gini`` is the
    Gini coefficient of the yearly amounts (0 when all are equal).
    """
    rows = _payments(tables, labels=()).where(in_years("transaction_time", min(years), max(years)))
    spend = (rows.groupBy(F.year("transaction_time").alias("_year"), "customer_id")
             .agg(F.sum("charged_amount").alias("spend"))
             .where(F.col("spend").isNotNull()).checkpoint())
    results = []
    for year in years:
        one = concentration(spend.where(F.col("_year") == year).drop("_year"), "spend",
                            list(CONCENTRATION_TOP.values()), list(CONCENTRATION_TOP))
        results.append(one.select(F.lit(year).alias("year"), "*"))
    out = results[0]
    for other in results[1:]:
        out = out.unionByName(other)
    return out.withColumnRenamed("num_entities", "num_customers").withColumnRenamed(
        "total_value", "total_amount").orderBy("year")


# Bands of days between a customer's first and second successful payment
# (upper bounds inclusive), and the label of customers who never paid again.
SECOND_PAYMENT_BOUNDS = [0, 7, 30, 90, 365]
SECOND_PAYMENT_LABELS = ["same day", "1-7", "8-30", "31-90", "91-365", "over 365"]
NO_SECOND_PAYMENT = "none"


@wallet_query
def time_to_second_payment(tables: WalletTables) -> DataFrame:
    """Per first-payment month: customers by days until their second successful payment.

    Over the distinct successful payments of 2019-2020. A second payment on the
    first day counts as the same day. Each customer's ordered days are at most
    the days of the calendar, so the per-customer window stays small even for a
    customer holding a large share of the rows.
    """
    days = (_payments(tables, labels=()).where(in_years("transaction_time", 2019, 2020))
            .groupBy("customer_id", epoch_day("transaction_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("customer_id").orderBy("day")
    firsts = (days.withColumn("_next", F.lead("day").over(w))
              .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1))
    gap = F.when(F.col("_n") >= 2, F.lit(0)).otherwise(F.col("_next") - F.col("day"))
    band = F.when(gap.isNull(), F.lit(len(SECOND_PAYMENT_LABELS))).otherwise(
        band_index(gap, SECOND_PAYMENT_BOUNDS))
    labels = [*SECOND_PAYMENT_LABELS, NO_SECOND_PAYMENT]
    first_month = F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month")
    counts = (firsts.groupBy(first_month.alias("first_month"), band.alias("_band"))
              .agg(F.count(F.lit(1)).alias("num_customers")))
    cohort = F.sum("num_customers").over(Window.partitionBy("first_month"))
    return (counts.withColumn("cohort_customers", cohort)
            .withColumn("share", ratio("num_customers", "cohort_customers"))
            .withColumn("days_band", band_label(F.col("_band"), labels))
            .orderBy("first_month", "_band")
            .select("first_month", "days_band", "num_customers", "cohort_customers", "share"))


@wallet_query
def category_pair_cooccurrence(tables: WalletTables) -> DataFrame:
    """For each pair of payment categories, the 2019 customers who paid in both.

    Customers are first grouped by their set of categories (bounded by the
    dimension), and pairs are formed once per distinct set, weighted by its size.
    """
    rows = fact_rows(tables, years=(2019,), distinct=False, scenario=is_payment())
    rows = with_scenario(tables, rows, ["category"]).where(
        F.col("customer_id").isNotNull() & F.col("category").isNotNull())
    sets = (rows.groupBy("customer_id")
            .agg(F.array_sort(F.collect_set("category")).alias("_set"))
            .groupBy("_set").agg(F.count("customer_id").alias("_n")))
    pairs = sets.select("_n", F.explode(F.expr(
        "flatten(transform(_set, a -> transform(filter(_set, b -> b > a), "
        "b -> named_struct('category_a', a, 'category_b', b))))")).alias("_p"))
    return (pairs.groupBy("_p.category_a", "_p.category_b")
            .agg(F.sum("_n").alias("num_customers")))


def payment_transitions(tables: WalletTables) -> DataFrame:
    """(from_category, to_category) for each customer's consecutive successful payments."""
    rows = _payments(tables)
    return consecutive_transitions(rows, "customer_id", "transaction_time", "transaction_id",
                                   "category")


@wallet_query
def category_transitions(tables: WalletTables) -> DataFrame:
    """How often a payment in one category is followed by the customer's next in each category."""
    return (payment_transitions(tables)
            .groupBy("from_category", "to_category")
            .agg(F.count(F.lit(1)).alias("num_transitions")))


@wallet_query
def monthly_cohort_retention(tables: WalletTables) -> DataFrame:
    """Retention of every monthly cohort of paying customers over 2019-2020, long form."""
    rows = _payments(tables, labels=(), distinct=False)
    return (cohort_retention(rows, "customer_id", "transaction_time")
            .select("cohort_month", F.col("age").cast("int").alias("age"), "active_customers",
                    "cohort_size", "retention_rate")
            .orderBy("cohort_month", "age"))


@wallet_query
def weekly_cohort_retention(tables: WalletTables) -> DataFrame:
    """Retention of weekly cohorts (Monday weeks) of paying customers over 2019-2020, long form.

    A customer's cohort is the week of their first successful payment of the
    period; age is whole weeks since that week.
    """
    rows = _payments(tables, labels=(), distinct=False).where(
        in_years("transaction_time", 2019, 2020))
    return (cohort_retention(rows, "customer_id", "transaction_time", grain="week")
            .select("cohort_week", F.col("age").cast("int").alias("age"), "active_customers",
                    "cohort_size", "retention_rate")
            .orderBy("cohort_week", "age"))


@wallet_query
def platform_switching(tables: WalletTables) -> DataFrame:
    """Customers whose main device platform changed from one calendar month to the next.

    A customer's main platform in a month is the one with most of their
    successful payments that month (the smaller platform id on a tie); months
    with only a NULL platform are skipped. For every pair of consecutive
    calendar months in which the customer paid, a change of main platform is
    counted under its (from, to) pair. Per-customer rows are one per active
    month, so the window stays small for any customer.
    """
    rows = (_payments(tables, labels=()).where(in_years("transaction_time", 2019, 2020))
            .where(F.col("platform_id").isNotNull()))
    per_platform = rows.groupBy("customer_id", month_start("transaction_time").alias("month"),
                                "platform_id").agg(F.count(F.lit(1)).alias("_n"))
    main = per_platform.groupBy("customer_id", "month").agg(
        F.max_by("platform_id", F.struct(F.col("_n"), -F.col("platform_id"))).alias("platform_id"))
    w = Window.partitionBy("customer_id").orderBy("month")
    moves = (main.withColumn("_next_month", F.lead("month").over(w))
             .withColumn("to_platform_id", F.lead("platform_id").over(w))
             .where((F.col("_next_month") == F.add_months("month", 1))
                    & (F.col("to_platform_id") != F.col("platform_id"))))
    counts = moves.groupBy(F.col("platform_id").alias("from_platform_id"), "to_platform_id").agg(
        F.count(F.lit(1)).alias("num_switches"),
        F.count_distinct("customer_id").alias("num_customers"))
    names = tables.small("dim_platform")
    frm = names.select(F.col("platform_id").alias("from_platform_id"),
                       F.col("payment_platform").alias("from_platform"))
    to = names.select(F.col("platform_id").alias("to_platform_id"),
                      F.col("payment_platform").alias("to_platform"))
    return (counts.join(frm, "from_platform_id", "left").join(to, "to_platform_id", "left")
            .select("from_platform_id", "from_platform", "to_platform_id", "to_platform",
                    "num_switches", "num_customers")
            .orderBy("from_platform_id", "to_platform_id"))


RETURN_WINDOW_DAYS = 90


@wallet_query
def promotion_first_payment_retention(tables: WalletTables) -> DataFrame:
    """Do customers whose first payment used a promotion come back within 90 days?

    Over the distinct successful payments of 2019-2020. A customer's first
    payment is their earliest (ties by transaction id); they returned when
    another payment falls on the same day or at most 90 days later. Customers whose
    first payment is less than 90 days before the end of 2020 are left out. One row per
    promoted flag of the first payment, with customers, returned customers and
    the return rate. Per customer the rows are reduced to one per active day
    first, so the ordered window is bounded by the calendar.
    """
    rows = _payments(tables, labels=()).where(in_years("transaction_time", 2019, 2020))
    first_of_day = F.min_by(F.col("promotion_id").isNotNull(),
                            F.struct("transaction_time", "transaction_id"))
    days = (rows.groupBy("customer_id", epoch_day("transaction_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("_n"), first_of_day.alias("promoted")))
    w = Window.partitionBy("customer_id").orderBy("day")
    firsts = (days.withColumn("_next", F.lead("day").over(w))
              .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
              .where(F.col("day") <= epoch_day(F.lit(CHURN_AS_OF)) - RETURN_WINDOW_DAYS))
    returned = (F.col("_n") >= 2) | (F.col("_next") - F.col("day") <= RETURN_WINDOW_DAYS)
    return (firsts.groupBy(F.col("promoted").alias("promoted_first_payment"))
            .agg(F.count(F.lit(1)).alias("num_customers"),
                 F.count(F.when(returned, 1)).alias("returned_customers"))
            .withColumn("return_rate", ratio("returned_customers", "num_customers"))
            .orderBy("promoted_first_payment"))


@wallet_query
def new_vs_returning_monthly(tables: WalletTables) -> DataFrame:
    """Active customers per month split into first-time and returning."""
    months = entity_months(_known_customers(tables, distinct=False), "customer_id",
                           "transaction_time")
    first = F.min("activity_month").over(Window.partitionBy("customer_id"))
    flagged = months.withColumn("_new", F.col("activity_month") == first)
    counts = flagged.groupBy("activity_month").agg(
        F.count("customer_id").alias("active_customers"),
        F.count(F.when(F.col("_new"), 1)).alias("new_customers"))
    return (counts.select(F.year("activity_month").alias("year"),
                          F.month("activity_month").alias("month"), "active_customers",
                          "new_customers",
                          (F.col("active_customers") - F.col("new_customers"))
                          .alias("returning_customers"))
            .orderBy("year", "month"))


CUSTOMERS = {
    "payer_profiles": payer_profiles,
    "rfm_customer_metrics": rfm_customer_metrics,
    "rfm_customer_scores": rfm_customer_scores,
    "rfm_segment_migration": rfm_segment_migration,
    "active_day_distribution": active_day_distribution,
    "top_spenders": top_spenders,
    "customer_spend_percentile": customer_spend_percentile,
    "customer_monthly_activity": customer_monthly_activity,
    "customer_lifetime_summary": customer_lifetime_summary,
    "churned_customers": churned_customers,
    "reactivated_customers": reactivated_customers,
    "customer_type_mix": customer_type_mix,
    "first_payment_scenario": first_payment_scenario,
    "top_customers_per_category": top_customers_per_category,
    "amount_anomalies": amount_anomalies,
    "rapid_failure_bursts": rapid_failure_bursts,
    "inter_payment_gap_distribution": inter_payment_gap_distribution,
    "category_pair_cooccurrence": category_pair_cooccurrence,
    "category_transitions": category_transitions,
    "monthly_cohort_retention": monthly_cohort_retention,
    "new_vs_returning_monthly": new_vs_returning_monthly,
    "spend_concentration": spend_concentration,
    "time_to_second_payment": time_to_second_payment,
    "weekly_cohort_retention": weekly_cohort_retention,
    "platform_switching": platform_switching,
    "promotion_first_payment_retention": promotion_first_payment_retention,
}
