"""Customer segments at every month end, from one pass over the transactions.

What a customer did is summed up once for each month. Running totals of these few rows give the
customer's state at every later month end, and all month ends are ranked together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions.calendar import month_start
from walletscope.functions.text import percent_text
from walletscope.plans.reports import score_rfm, telco_card_rows
from walletscope.sources.tables import WalletTables, wallet_query

FIRST_MONTH, LAST_MONTH = dt.date(2019, 1, 1), dt.date(2020, 12, 1)


def month_end_states(rows: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Recency, frequency and monetary of each customer at the month ends from their first payment on.

    Rows before the first month count from its end on, rows after the last month at its end.
    """
    month = F.greatest(F.lit(first), F.least(F.lit(last), month_start("transaction_time")))
    day = F.to_date("transaction_time")
    months = rows.groupBy("customer_id", month.alias("month")).agg(
        F.max(day).alias("last_day"), F.count_distinct(day).alias("days"), F.sum("charged_amount").alias("amount"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    states = months.select(
        "customer_id", "month", F.add_months(F.lead("month").over(by_month), -1).alias("until"),
        F.max("last_day").over(so_far).alias("last_day"), F.sum("days").over(so_far).alias("frequency"),
        F.sum("amount").over(so_far).alias("monetary"))
    until = F.coalesce("until", F.lit(last))
    ends = states.select("*", F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("_month"))
    ends = ends.withColumn("snapshot_date", F.last_day("_month"))
    return ends.select("snapshot_date", "customer_id", F.datediff("snapshot_date", "last_day").alias("recency"),
                       "frequency", "monetary")


@wallet_query
def rfm_segment_monthly_snapshot(tables: WalletTables) -> DataFrame:
    """Size and share of each RFM segment of Telco Card payers at every month end of 2019-2020."""
    scored = score_rfm(month_end_states(telco_card_rows(tables)), within=["snapshot_date"])
    sizes = scored.groupBy("snapshot_date", "segment").agg(F.count("customer_id").alias("number_users"))
    total = F.sum("number_users").over(Window.partitionBy("snapshot_date"))
    return sizes.withColumn("total_users", total).withColumn("pct", percent_text("number_users", "total_users"))


SNAPSHOTS = {"rfm_segment_monthly_snapshot": rfm_segment_monthly_snapshot}
