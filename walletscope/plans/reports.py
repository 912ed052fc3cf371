"""The sixteen wallet reports: transaction mix, customer profiles and distributions,
Telco Card cohorts and RFM segments, and Billing / utility time series.

Each job takes ``(spark, tables_dir)``; ``job.on_tables(tables)`` runs it on
already loaded DataFrames. Percentages are text with two decimals rounded half
away from zero (see ``percent_text``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions.calendar import in_years, month_diff, month_key, us_date_text
from walletscope.functions.text import percent_text
from walletscope.operators.cohorts import entity_months, retention_matrix
from walletscope.operators.profiling import (
    binned_histogram, entity_profile, frequency_table, metric_summary, share_of_total, top_k)
from walletscope.operators.segmentation import (
    RFM_DEFAULT_SEGMENT, RFM_SEGMENT_RULES, percentile_tiers, rfm_metrics, rfm_score,
    rule_segments)
from walletscope.operators.timeseries import (
    component_pivot, index_to_base, period_columns, running_total)
from walletscope.plans.rows import (
    BILLING, PAYMENT, TELCO_CARD, UTILITIES, fact_rows, payments_2019, with_scenario)
from walletscope.sources.tables import WalletTables, wallet_query

# Labels of the customer metric summary, verbatim.
METRIC_LABELS = {
    "The number of transaction": "num_trans",
    "The number of scenarios": "num_scen",
    "The number of categories": "num_category",
    "The total charged amount": "total_amount",
}
# Total-spend bands of one million, upper bound included, and the overflow band.
SPEND_BAND_BOUNDS = [i * 1_000_000 for i in range(1, 11)]
SPEND_BAND_LABELS = ["0-01M", "01-02M", "02-03M", "03-04M", "04-05M", "05-06M",
                     "06-07M", "07-08M", "08-09M", "09-10M", ">10M"]
RFM_AS_OF = dt.date(2020, 12, 31)
COHORT_AGES = list(range(12))


def _successful_2019_with_labels(tables: WalletTables, labels) -> DataFrame:
    rows = fact_rows(tables, years=(2019,), distinct=False)
    return with_scenario(tables, rows, labels)


def _type_shares(tables: WalletTables) -> DataFrame:
    rows = _successful_2019_with_labels(tables, ["transaction_type"])
    shares = share_of_total(rows, ["transaction_type"], F.count("transaction_id"))
    return shares.withColumn("pct", percent_text("num_trans", "total_num_trans"))


@wallet_query
def top_transaction_types(tables: WalletTables) -> DataFrame:
    """The five transaction types with most successful 2019 transactions and their share.

    The total includes every type, the unmatched (NULL) one too, and is taken
    before the cut. Ties go to the smaller label.
    """
    return top_k(_type_shares(tables), 5,
                 [F.desc("num_trans"), F.asc_nulls_first("transaction_type")])


@wallet_query
def top_transaction_types_as_written(tables: WalletTables) -> DataFrame:
    """Literal variant: keeps the five types whose percentage *text* sorts highest.

    As text ``7.66%`` sorts above ``60.01%``, so the largest type can be lost.
    """
    return top_k(_type_shares(tables), 5,
                 [F.desc("pct"), F.asc_nulls_first("transaction_type")])


@wallet_query
def category_share_by_type(tables: WalletTables) -> DataFrame:
    """Each category's share of its transaction type, successful 2019 transactions."""
    rows = _successful_2019_with_labels(tables, ["transaction_type", "category"])
    shares = share_of_total(rows, ["transaction_type", "category"], F.count("transaction_id"),
                            within=["transaction_type"])
    return (shares.withColumn("pct_type", percent_text("num_trans", "total_num_trans"))
            .orderBy(F.asc_nulls_first("transaction_type"), F.asc_nulls_first("category")))


def payer_profiles_2019(tables: WalletTables) -> DataFrame:
    """Per 2019 paying customer (NULL a group): payments, scenarios, categories, spend."""
    return tables.base("payer_profiles_2019", lambda: entity_profile(
        payments_2019(tables, ["category"]), "customer_id",
        counts={"num_trans": "transaction_id"},
        distincts={"num_scen": "scenario_id", "num_category": "category"},
        sums={"total_amount": "charged_amount"}, grain=["scenario_id", "category"]))


@wallet_query
def top_paying_customers(tables: WalletTables) -> DataFrame:
    """The ten customers with the most successful 2019 payments, ties by customer id."""
    return top_k(payer_profiles_2019(tables), 10,
                 [F.desc("num_trans"), F.asc_nulls_first("customer_id")])


@wallet_query
def customer_metric_summary(tables: WalletTables) -> DataFrame:
    """Min, max and mean of the four payer metrics over all 2019 paying customers.

    The three count means truncate toward zero; the amount mean is exact.
    """
    return metric_summary(payer_profiles_2019(tables), METRIC_LABELS,
                          integer_mean_columns=["num_trans", "num_scen", "num_category"])


@wallet_query
def category_count_distribution(tables: WalletTables) -> DataFrame:
    """Paying customers of 2019 by the number of distinct categories they used."""
    profiles = payer_profiles_2019(tables).select("customer_id", "num_category")
    return frequency_table(profiles, "num_category", "customer_id").orderBy("num_category")


@wallet_query
def scenario_count_distribution(tables: WalletTables) -> DataFrame:
    """Paying customers of 2019 by the number of distinct scenarios they used."""
    profiles = payer_profiles_2019(tables).select("customer_id", "num_scen")
    return frequency_table(profiles, "num_scen", "customer_id").orderBy("num_scen")


@wallet_query
def spend_distribution(tables: WalletTables) -> DataFrame:
    """Paying customers of 2019 per total-spend band of one million, in band order.

    Negative totals fall in the first band; NULL totals in the overflow band.
    """
    profiles = payer_profiles_2019(tables).select("customer_id", "total_amount")
    return binned_histogram(profiles, "total_amount", SPEND_BAND_BOUNDS, SPEND_BAND_LABELS,
                            {"num_customers": F.count("customer_id")},
                            label_name="charged_amount_range")


def _telco_card_2019_months(tables: WalletTables) -> DataFrame:
    """(customer, first month, active month, age) of 2019 Telco Card payers."""
    def build():
        rows = fact_rows(tables, years=(2019,), distinct=False, time_years=(2019, 2019),
                         scenario=F.col("sub_category") == TELCO_CARD)
        em = entity_months(rows, "customer_id", "transaction_time")
        return (em.withColumn("first_month_start",
                              F.min("activity_month").over(Window.partitionBy("customer_id")))
                .withColumn("age", month_diff("first_month_start", "activity_month")))
    return tables.base("telco_card_2019_months", build)


def _telco_card_2019_cohorts(tables: WalletTables) -> DataFrame:
    """Active customers per (2019 first month, age) with the cohort size."""
    counts = (_telco_card_2019_months(tables)
              .groupBy(F.month("first_month_start").alias("first_month"), "age")
              .agg(F.count("customer_id").alias("retained_users")))
    size = F.max(F.when(F.col("age") == 0, F.col("retained_users"))).over(
        Window.partitionBy("first_month"))
    return counts.withColumn("original_users", size)


@wallet_query
def january_cohort_retention(tables: WalletTables) -> DataFrame:
    """Customers who first paid for Telco Card in January 2019, active per later 2019 month."""
    jan = _telco_card_2019_cohorts(tables).where(F.col("first_month") == 1)
    return (jan.select((F.col("age") + 1).cast("int").alias("present_month"),
                       F.col("first_month").cast("int").alias("first_purchase"),
                       F.col("age").cast("int").alias("subsequent_month"),
                       "retained_users", "original_users",
                       percent_text("retained_users", "original_users").alias("pct_retained"))
            .orderBy("present_month"))


@wallet_query
def cohort_retention_matrix(tables: WalletTables) -> DataFrame:
    """Telco Card retention triangle for 2019: a row per first month, a column per age 0-11."""
    cohorts = _telco_card_2019_cohorts(tables).withColumn(
        "pct", percent_text("retained_users", "original_users"))
    matrix = retention_matrix(cohorts, "first_month", "age", "pct", COHORT_AGES,
                              keys=["original_users"])
    return (matrix.select(F.col("first_month").cast("int").alias("first_month"),
                          "original_users", *[str(a) for a in COHORT_AGES])
            .orderBy("first_month"))


def telco_card_rows(tables: WalletTables, before: dt.date | None = None) -> DataFrame:
    """Distinct successful Telco Card rows of both tables (optionally before a date)."""
    where = None
    if before is not None:
        where = F.col("transaction_time") < F.lit(
            dt.datetime(before.year, before.month, before.day)).cast("timestamp_ntz")
    return fact_rows(tables, scenario=F.col("sub_category") == TELCO_CARD, where=where)


def rfm_table(tables: WalletTables, as_of: dt.date = RFM_AS_OF, literal_recency: bool = False,
              before: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary per Telco Card payer (NULL customer a group).

    With ``literal_recency`` the last date is the greatest ``MM/dd/yyyy`` text,
    read back as a date.
    """
    rows = telco_card_rows(tables, before)
    last = None
    if literal_recency:
        last = F.to_date(F.max(us_date_text("transaction_time")), "MM/dd/yyyy")
    return rfm_metrics(rows, "customer_id", "transaction_time", "charged_amount", as_of,
                       last_date=last)


RFM_ORDERINGS = [("recency", False, "r_rank", "r_tier"),
                 ("frequency", True, "f_rank", "f_tier"),
                 ("monetary", True, "m_rank", "m_tier")]


def score_rfm(metrics: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Percent ranks, tiers, three-digit score and named segment per customer.

    Customers are ranked among all, or ``within`` groups. The customer table is checkpointed
    first: ranking reads it more than once.
    """
    metrics = metrics.checkpoint()
    tiered = percentile_tiers(metrics, RFM_ORDERINGS, within=within)
    score = rfm_score("r_tier", "f_tier", "m_tier")
    return (tiered.withColumn("rfm_score", score)
            .withColumn("segment", rule_segments(F.col("rfm_score"), RFM_SEGMENT_RULES,
                                                 RFM_DEFAULT_SEGMENT)))


def segment_summary(scored: DataFrame) -> DataFrame:
    """Size and share of each segment, largest first (ties by segment name)."""
    shares = share_of_total(scored, ["segment"], F.count("customer_id"),
                            value_name="number_users", total_name="total_users")
    return (shares.withColumn("pct", percent_text("number_users", "total_users"))
            .orderBy(F.desc("number_users"), F.asc("segment")))


@wallet_query
def rfm_segment_summary(tables: WalletTables) -> DataFrame:
    """RFM segments of Telco Card payers over 2019-2020, scored as of 2020-12-31."""
    return segment_summary(score_rfm(rfm_table(tables)))


@wallet_query
def rfm_segment_summary_as_written(tables: WalletTables) -> DataFrame:
    """Literal variant whose recency uses the greatest ``MM/dd/yyyy`` date text."""
    return segment_summary(score_rfm(rfm_table(tables, literal_recency=True)))


def _billing_2019(tables: WalletTables) -> DataFrame:
    """Successful Billing transactions of the 2019 table (repeats counted) per month and sub-category."""
    def build():
        rows = fact_rows(tables, years=(2019,), distinct=False,
                         scenario=F.col("category") == BILLING)
        return (with_scenario(tables, rows, ["sub_category"])
                .groupBy(*period_columns("transaction_time", "month"),
                         month_key("transaction_time").alias("time_calendar"), "sub_category")
                .agg(F.count("transaction_id").alias("num_trans")))
    return tables.base("billing_2019", build)


@wallet_query
def billing_monthly_trend(tables: WalletTables) -> DataFrame:
    """Successful Billing transactions of the 2019 table per month of their time."""
    return (_billing_2019(tables).groupBy("year", "month", "time_calendar")
            .agg(F.sum("num_trans").alias("number_trans")).orderBy("year", "month"))


@wallet_query
def billing_subcategory_trend(tables: WalletTables) -> DataFrame:
    """Successful Billing transactions of the 2019 table per month and sub-category."""
    return (_billing_2019(tables).drop("time_calendar")
            .orderBy("year", "month", F.asc_nulls_first("sub_category")))


UTILITY_COLUMNS = {"electricity_trans": "Electricity", "internet_trans": "Internet",
                   "water_trans": "Water"}


def _utility_pivot(tables: WalletTables) -> DataFrame:
    return component_pivot(_billing_2019(tables), ["year", "month"], "sub_category", UTILITY_COLUMNS,
                           count=F.col("num_trans"))


@wallet_query
def billing_subcategory_pivot(tables: WalletTables) -> DataFrame:
    """Monthly successful 2019 Billing transactions of the three utilities side by side."""
    return _utility_pivot(tables).orderBy("year", "month")


@wallet_query
def billing_subcategory_share(tables: WalletTables) -> DataFrame:
    """Each utility's monthly share among the three utilities (NULL for an empty month)."""
    pivot = _utility_pivot(tables)
    total = F.col("electricity_trans") + F.col("internet_trans") + F.col("water_trans")
    return (pivot.withColumn("total_trans_month", total)
            .withColumns({
                "electricity_pct": percent_text("electricity_trans", "total_trans_month"),
                "internet_pct": percent_text("internet_trans", "total_trans_month"),
                "water_pct": percent_text("water_trans", "total_trans_month")})
            .orderBy("year", "month"))


def _utility_days(tables: WalletTables) -> DataFrame:
    """Customer and date of the utility payments of both years.

    Repeats cannot change a distinct customer count, so they are removed only for storing.
    """
    def build():
        rows = fact_rows(tables, distinct=False, scenario=F.col("sub_category").isin(UTILITIES))
        return rows.select("customer_id", F.to_date("transaction_time").alias("day"))
    return tables.base("utility_days", build, compact=DataFrame.distinct)


@wallet_query
def utility_customer_index(tables: WalletTables) -> DataFrame:
    """Monthly distinct utility payers and their change against the first month present."""
    monthly = (_utility_days(tables).groupBy(*period_columns("day", "month"))
               .agg(F.count_distinct("customer_id").alias("num_customers")))
    indexed = index_to_base(monthly, "num_customers", ["year", "month"], "starting_point")
    return (indexed.withColumn(
        "difference_pct",
        percent_text(F.col("num_customers") - F.col("starting_point"), F.col("starting_point")))
        .orderBy("year", "month"))


@wallet_query
def utility_weekly_running_total(tables: WalletTables) -> DataFrame:
    """Weekly distinct utility payers and their running sum within each year.

    A customer active in two weeks counts twice in the running sum.
    """
    weekly = (_utility_days(tables).groupBy(*period_columns("day", "week"))
              .agg(F.count_distinct("customer_id").alias("num_customers")))
    return running_total(weekly, "num_customers", ["week"], "rolling_users", reset_by=["year"])


REPORTS = {
    "top_transaction_types": top_transaction_types,
    "category_share_by_type": category_share_by_type,
    "top_paying_customers": top_paying_customers,
    "customer_metric_summary": customer_metric_summary,
    "category_count_distribution": category_count_distribution,
    "scenario_count_distribution": scenario_count_distribution,
    "spend_distribution": spend_distribution,
    "january_cohort_retention": january_cohort_retention,
    "cohort_retention_matrix": cohort_retention_matrix,
    "rfm_segment_summary": rfm_segment_summary,
    "billing_monthly_trend": billing_monthly_trend,
    "billing_subcategory_trend": billing_subcategory_trend,
    "billing_subcategory_pivot": billing_subcategory_pivot,
    "billing_subcategory_share": billing_subcategory_share,
    "utility_customer_index": utility_customer_index,
    "utility_weekly_running_total": utility_weekly_running_total,
}
