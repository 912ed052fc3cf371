"""What a customer did shortly before each transaction, from a table organised by customer.

The transactions are written once, in buckets by customer. Groupings and windows by customer read a
bucket as it is, with no shuffle. Only customers with very many rows are dealt out by day.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from walletscope.functions.calendar import epoch_micros
from walletscope.operators.combine import checked_broadcast
from walletscope.plans.rows import merged_rows
from walletscope.session import fresh_work_path
from walletscope.sources.outputs import input_fingerprint
from walletscope.sources.tables import WalletTables, wallet_query

#: Bytes of input behind one bucket, and rows from which a customer is dealt out by day. Input takes some 16 bytes
#: for a row and the moments of a row some 300, so a bucket of this size is sorted in memory.
BUCKET_BYTES, MANY_ROWS = 16 << 20, 1_000_000
HOUR = 3_600_000_000
DAY = 24 * HOUR


def customer_transactions(tables: WalletTables) -> DataFrame:
    """The rows of known customers after the 2020 load, stored in buckets by customer and sorted by time.

    The table is registered in the session's catalog under a name that stands for its input, and
    written only if it is not there yet.
    """
    spark = tables.spark
    name = "customer_transactions_" + input_fingerprint(tables.fact_2019, input_fingerprint(tables.fact_2020))
    try:
        return spark.table(name)
    except AnalysisException:
        rows = merged_rows(tables, where=F.col("customer_id").isNotNull())
        files = [f for facts in tables.named_facts().values() for f in facts.inputFiles()]
        size = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]
        buckets = max(8, -(-size // BUCKET_BYTES))
        (rows.hint("rebalance", buckets, "customer_id").write.bucketBy(buckets, "customer_id")
         .sortBy("customer_id", "transaction_time").option("path", fresh_work_path(spark, name)).saveAsTable(name))
        return spark.table(name)


def _moments(rows: DataFrame) -> DataFrame:
    """Each row at its time, and again where it leaves the last hour, day or 30 days, with what it adds there.

    The sum of all that lies before a moment is then what the spans up to it hold.
    """
    failed = F.when(F.col("status_id") != 1, 1).otherwise(0)
    spend = F.when(F.col("status_id") == 1, F.coalesce("charged_amount", F.lit(0))).otherwise(0)

    def moment(after: int, trans: Column | int, failures: Column | int, spent: Column | int) -> Column:
        return F.struct(F.lit(after).cast("long").alias("after"), F.lit(trans).cast("long").alias("trans"),
                        F.lit(failures).cast("long").alias("failures"), F.lit(spent).cast("long").alias("spent"))

    moments = F.array(moment(0, 1, failed, spend), moment(HOUR, -1, 0, 0), moment(DAY, 0, -failed, 0),
                      moment(30 * DAY, 0, 0, -spend))
    some = F.filter(moments, lambda m: (m.after == 0) | (m.trans != 0) | (m.failures != 0) | (m.spent != 0))
    return (rows.select("*", epoch_micros("transaction_time").alias("_us"), F.inline(some))
            .withColumn("_at", F.col("_us") + F.col("after")))


SUMS = ["trans", "failures", "spent"]


def _features(moments: DataFrame, carried: list[Column], first_use: Column) -> DataFrame:
    """The own moment of each row with what lies before it; ``carried`` comes from earlier partitions."""
    trans, failures, spent, previous = carried
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return moments.where("after = 0").select(
        "transaction_id", "customer_id", "transaction_time", "status_id", "charged_amount",
        trans.alias("trans_1h"), failures.alias("failed_24h"), spent.alias("spend_30d"),
        F.when(previous.isNotNull(), F.timestamp_add("MICROSECOND", previous, epoch)).alias("previous_time"),
        (F.col("_us") == first_use).alias("new_platform"))


def _before(window: WindowSpec) -> list[Column]:
    own = F.when(F.col("after") == 0, F.col("_us"))
    return [F.coalesce(F.sum(c).over(window), F.lit(0)).alias(f"_{c}") for c in SUMS] + [F.max(own).over(window).alias("_previous")]


def features_by_customer(rows: DataFrame) -> DataFrame:
    """Features of customers whose rows fit one task each."""
    earlier = Window.partitionBy("customer_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    first = F.min(epoch_micros("transaction_time")).over(Window.partitionBy("customer_id", "platform_id"))
    found = _moments(rows.withColumn("_first", first)).select("*", *_before(earlier))
    return _features(found, [F.col(f"_{c}") for c in [*SUMS, "previous"]], F.col("_first"))


def features_by_day(rows: DataFrame) -> DataFrame:
    """Features of few customers with very many rows: every day of theirs is a task's work of its own.

    The totals of a customer's earlier days come from a table with one row for each day.
    """
    moments = _moments(rows).withColumn("_day", F.floor(F.col("_at") / DAY))
    own = F.max(F.when(F.col("after") == 0, F.col("_us"))).alias("previous")
    days = moments.groupBy("customer_id", "_day").agg(*(F.sum(c).alias(c) for c in SUMS), own)
    earlier = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "_day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_days_{c}") for c in SUMS),
                       F.max("previous").over(earlier).alias("_days_previous"))
    used = rows.groupBy("customer_id", "platform_id").agg(F.min(epoch_micros("transaction_time")).alias("_first"))
    used = used.select(F.col("customer_id").alias("_c"), F.col("platform_id").alias("_p"), "_first")
    in_day = Window.partitionBy("customer_id", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = (moments.repartition("customer_id", "_day").select("*", *_before(in_day)).where("after = 0")
             .join(checked_broadcast(days), ["customer_id", "_day"])
             .join(checked_broadcast(used), (F.col("customer_id") == F.col("_c")) & F.col("platform_id").eqNullSafe(F.col("_p"))))
    carried = [F.col(f"_{c}") + F.col(f"_days_{c}") for c in SUMS] + [F.coalesce("_previous", "_days_previous")]
    return _features(found, carried, F.col("_first"))


def history_features(rows: DataFrame, many_rows: int = MANY_ROWS) -> DataFrame:
    """Per row of a table organised by customer, what the customer did before its time."""
    # Each of these customers has ``many_rows`` rows, so the list is short beside the table.
    busy = [r.customer_id for r in rows.groupBy("customer_id").count().where(F.col("count") >= many_rows).collect()]
    if not busy:
        return features_by_customer(rows)
    is_busy = F.col("customer_id").isin(busy)
    return features_by_customer(rows.where(~is_busy)).unionByName(features_by_day(rows.where(is_busy)))


@wallet_query
def transaction_risk_features(tables: WalletTables) -> DataFrame:
    """For every transaction: the customer's transactions in the hour, failures in the day and spend in the
    30 days before it, the time of the one before, and whether the device is new to the customer."""
    return history_features(customer_transactions(tables))


RISK = {"transaction_risk_features": transaction_risk_features}
