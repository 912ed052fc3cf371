"""Data quality of the yearly loads: validation and quarantine, rule counts, late and
repeated rows, orphan scenarios, untidy labels, amount consistency; plus the
load jobs that turn the yearly files into one clean transaction table.

Each job takes ``(spark, tables_dir)``. Jobs that write take an output folder;
without one they use a folder under the session's shared working folder named
after their input, so a rerun finds and reuses what a finished run wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.functions.calendar import in_years
from walletscope.operators.combine import stack_periods
from walletscope.session import work_path
from walletscope.sources.outputs import input_fingerprint, write_committed
from walletscope.sources.tables import FACT_COLUMNS, FACT_TABLES, WalletTables, wallet_query

# Load validation rules, in the order they are tested; the first broken one is the reason.
QUARANTINE_RULES = ["null_customer", "null_scenario", "unknown_scenario", "null_amount"]
# Data-quality rules counted per yearly table.
QUALITY_RULES = ["total_rows", "null_customer", "null_scenario", "unknown_scenario",
                 "unknown_status", "unknown_platform", "unknown_channel", "null_amount",
                 "negative_amount", "amount_mismatch", "outside_year", "repeated_row"]
LABEL_COLUMNS = ["transaction_type", "category", "sub_category"]


def tagged_rows(tables: WalletTables) -> DataFrame:
    """Every row of both tables (repeats kept) with ``source_table`` and ``table_year``."""
    frames = [tables.fact(year).select(F.lit(name).alias("source_table"),
                                       F.lit(year).alias("table_year"), *FACT_COLUMNS)
              for year, name in FACT_TABLES.items()]
    return frames[0].unionByName(frames[1])


def _flag_known(tables: WalletTables, df: DataFrame, dim: str, key: str, flag: str) -> DataFrame:
    """Add ``flag`` = the row's ``key`` exists in dimension ``dim`` (broadcast, checked)."""
    keys = tables.small(dim).select(key).withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _reason() -> Column:
    return (F.when(F.col("customer_id").isNull(), "null_customer")
            .when(F.col("scenario_id").isNull(), "null_scenario")
            .when(~F.col("_known_scenario"), "unknown_scenario")
            .when(F.col("charged_amount").isNull(), "null_amount"))


def validate(tables: WalletTables, df: DataFrame) -> DataFrame:
    """Add ``reason``: the first broken load rule, NULL for a valid row."""
    flagged = _flag_known(tables, df, "dim_scenario", "scenario_id", "_known_scenario")
    return flagged.withColumn("reason", _reason()).drop("_known_scenario")


QUARANTINE_COLUMNS = ["source_table", *FACT_COLUMNS, "reason"]


def quarantine_rows(tables: WalletTables) -> DataFrame:
    """Rows of both tables breaking a load rule, each with its first broken rule."""
    checked = validate(tables, tagged_rows(tables))
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _output_root(tables: WalletTables, job: str, output_dir: str | None) -> str:
    if output_dir:
        return output_dir
    return work_path(tables.spark, job, input_fingerprint(tables.fact_2019, tables.source))


@wallet_query
def quarantine_transactions(tables: WalletTables, output_dir: str | None = None) -> DataFrame:
    """The rows failing load validation, written to their own table and returned."""
    rows = quarantine_rows(tables)
    fp = input_fingerprint(rows, "quarantine")
    out = write_committed(rows, _output_root(tables, "quarantine", output_dir), "quarantine", fp)
    return out.select(*QUARANTINE_COLUMNS)


INGEST_COLUMNS = [*FACT_COLUMNS, "year", "month"]


@wallet_query
def ingest_transactions(tables: WalletTables, output_dir: str | None = None) -> DataFrame:
    """Load both yearly tables into one clean transaction table partitioned by month.

    The tables are read with the declared schema (a column or type change fails
    the load). Invalid rows go to a quarantine table with their reason; valid
    rows are kept once per identical whole row and written partitioned by year
    and month of their time. A rerun after a stop reuses finished outputs and
    never doubles rows.
    """
    root = _output_root(tables, "ingest", output_dir)
    checked = validate(tables, tagged_rows(tables))
    fp = input_fingerprint(checked, "ingest")
    write_committed(checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
                    root, "quarantine", fp)
    valid = (checked.where(F.col("reason").isNull()).select(*FACT_COLUMNS).distinct()
             .withColumn("year", F.year("transaction_time"))
             .withColumn("month", F.month("transaction_time"))
             .hint("rebalance", "year", "month"))
    out = write_committed(valid, root, "transactions", fp, partition_by=("year", "month"))
    return out.select(*INGEST_COLUMNS)


@wallet_query
def merge_transaction_years(tables: WalletTables, output_dir: str | None = None) -> DataFrame:
    """Upsert the 2020 load into the 2019 transactions by transaction id.

    Every id present in the 2020 load takes the distinct rows it has there,
    replacing all its 2019 rows; other ids keep their 2019 rows. The merged
    table is written as a new committed version; applying the same load again
    to that version yields the same rows, so a rerun changes nothing.
    """
    root = _output_root(tables, "merge", output_dir)
    target = tables.fact_2019.select(*FACT_COLUMNS).distinct()
    merged = upsert_by_key(target, tables.fact_2020.select(*FACT_COLUMNS), "transaction_id")
    fp = input_fingerprint(merged, "merge")
    return write_committed(merged, root, "transactions", fp).select(*FACT_COLUMNS)


def upsert_by_key(target: DataFrame, load: DataFrame, key: str) -> DataFrame:
    """Distinct rows of ``load`` replace every row of ``target`` (rows distinct) sharing their key.

    Idempotent: ``upsert_by_key(upsert_by_key(t, l), l)`` has the same rows.
    """
    incoming = load.distinct()
    kept = target.join(incoming.select(key).distinct(), key, "left_anti")
    return kept.unionByName(incoming)


@wallet_query
def transaction_quality_report(tables: WalletTables) -> DataFrame:
    """Rows breaking each data-quality rule, per yearly table (0 when none).

    Rules are independent. All but ``repeated_row`` come from one pass with
    map-side partial counts; repeats need a grouping on whole rows.
    """
    rows = tagged_rows(tables)
    rows = _flag_known(tables, rows, "dim_scenario", "scenario_id", "_ks")
    rows = _flag_known(tables, rows, "dim_status", "status_id", "_kst")
    rows = _flag_known(tables, rows, "dim_platform", "platform_id", "_kp")
    rows = _flag_known(tables, rows, "dim_payment_channel", "payment_channel_id", "_kc")
    c = F.col
    year_start = F.make_timestamp_ntz(c("table_year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                      F.lit(0))
    year_end = F.make_timestamp_ntz(c("table_year") + 1, F.lit(1), F.lit(1), F.lit(0),
                                    F.lit(0), F.lit(0))
    expected = c("original_price") - F.coalesce(c("discount_value"), F.lit(0))
    conditions = {
        "total_rows": F.lit(True),
        "null_customer": c("customer_id").isNull(),
        "null_scenario": c("scenario_id").isNull(),
        "unknown_scenario": c("scenario_id").isNotNull() & ~c("_ks"),
        "unknown_status": c("status_id").isNotNull() & ~c("_kst"),
        "unknown_platform": c("platform_id").isNotNull() & ~c("_kp"),
        "unknown_channel": c("payment_channel_id").isNotNull() & ~c("_kc"),
        "null_amount": c("charged_amount").isNull(),
        "negative_amount": c("charged_amount") < 0,
        "amount_mismatch": (c("original_price").isNotNull() & c("charged_amount").isNotNull()
                            & (c("charged_amount") != expected)),
        "outside_year": (c("transaction_time") < year_start) | (c("transaction_time") >= year_end),
    }
    counts = rows.groupBy("source_table").agg(
        *[F.count(F.when(cond, 1)).alias(rule) for rule, cond in conditions.items()])
    repeats = (tagged_rows(tables).groupBy("source_table", *FACT_COLUMNS).count()
               .groupBy("source_table").agg(F.sum(F.col("count") - 1).alias("repeated_row")))
    names = tables.spark.createDataFrame([(n,) for n in FACT_TABLES.values()], "source_table string")
    wide = (names.join(counts, "source_table", "left").join(repeats, "source_table", "left"))
    stacked = F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"),
                 F.coalesce(F.col(rule), F.lit(0)).cast("long").alias("violations"))
        for rule in QUALITY_RULES]))
    return wide.select("source_table", stacked)


@wallet_query
def enriched_transactions(tables: WalletTables) -> DataFrame:
    """Every row of both tables with its scenario, channel, platform and status labels."""
    rows = stack_periods(tables.fact_2019.select(*FACT_COLUMNS),
                         tables.fact_2020.select(*FACT_COLUMNS), distinct=False)
    for dim, key, labels in [("dim_scenario", "scenario_id", LABEL_COLUMNS),
                             ("dim_payment_channel", "payment_channel_id", ["payment_method"]),
                             ("dim_platform", "platform_id", ["payment_platform"]),
                             ("dim_status", "status_id", ["status_description"])]:
        rows = rows.join(tables.small(dim).select(key, *labels), key, "left")
    return rows.select(*FACT_COLUMNS, *LABEL_COLUMNS, "payment_method", "payment_platform",
                       "status_description")


@wallet_query
def distinct_transactions_both_years(tables: WalletTables) -> DataFrame:
    """Both yearly tables stacked by column name with identical whole rows kept once."""
    return stack_periods(tables.fact_2019.select(*FACT_COLUMNS),
                         tables.fact_2020.select(*FACT_COLUMNS))


@wallet_query
def late_row_report(tables: WalletTables) -> DataFrame:
    """Rows stamped outside their table's year, and whether the other table has the id."""
    parts = []
    for year, name in FACT_TABLES.items():
        other = tables.fact(2020 if year == 2019 else 2019)
        late = tables.fact(year).where(~in_years("transaction_time", year)).select(
            F.lit(name).alias("source_table"), "transaction_id", "customer_id", "status_id",
            "transaction_time")
        ids = (other.select("transaction_id")
               .join(late.select("transaction_id"), "transaction_id", "left_semi")
               .distinct().withColumn("in_other_table", F.lit(True)))
        parts.append(late.join(ids, "transaction_id", "left")
                     .withColumn("in_other_table",
                                 F.coalesce(F.col("in_other_table"), F.lit(False))))
    return parts[0].unionByName(parts[1]).select(
        "source_table", "transaction_id", "customer_id", "status_id", "transaction_time",
        "in_other_table")


@wallet_query
def duplicate_transaction_ids(tables: WalletTables) -> DataFrame:
    """Transaction ids on two or more rows of the two tables, with versions and tables.

    Rows are hash-partitioned once by transaction id; both groupings (whole rows,
    then ids) reuse that partitioning, so there is a single shuffle.
    """
    rows = tagged_rows(tables).repartition("transaction_id")
    versions = rows.groupBy(*FACT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("table_year") == 2019).alias("_in19"),
        F.max(F.col("table_year") == 2020).alias("_in20"))
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
        (F.max(F.col("_in19").cast("int")) + F.max(F.col("_in20").cast("int")))
        .cast("int").alias("num_tables"),
        (F.count_distinct("status_id") > 1).alias("status_changed"))
    return per_id.where(F.col("row_count") >= 2)


@wallet_query
def orphan_scenario_report(tables: WalletTables) -> DataFrame:
    """Scenario ids used by transactions but missing from the scenario dimension."""
    rows = stack_periods(tables.fact_2019.select(*FACT_COLUMNS),
                         tables.fact_2020.select(*FACT_COLUMNS), distinct=False)
    orphans = (rows.where(F.col("scenario_id").isNotNull())
               .join(tables.small("dim_scenario").select("scenario_id"), "scenario_id",
                     "left_anti"))
    return (orphans.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_distinct("customer_id").alias("num_customers"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
        F.count(F.when(F.col("status_id") == 1, 1)).alias("num_successful"))
        .orderBy(F.desc("num_rows"), F.asc("scenario_id")))


def normalize_label(column: Column) -> Column:
    """Label with surrounding (Unicode) white space removed, lower-cased."""
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


@wallet_query
def scenario_label_variants(tables: WalletTables) -> DataFrame:
    """Labels differing from another label of the same column only by case or outer spaces."""
    labels = None
    for name in LABEL_COLUMNS:
        part = (tables.scenario.where(F.col(name).isNotNull())
                .groupBy(F.col(name).alias("label"))
                .agg(F.count(F.lit(1)).alias("num_scenarios"))
                .select(F.lit(name).alias("column_name"),
                        normalize_label(F.col("label")).alias("normalized_value"),
                        "label", "num_scenarios"))
        labels = part if labels is None else labels.unionByName(part)
    spellings = (labels.groupBy("column_name", "normalized_value")
                 .agg(F.count(F.lit(1)).alias("_spellings")))
    return (labels.join(spellings, ["column_name", "normalized_value"])
            .where(F.col("_spellings") >= 2).drop("_spellings")
            .select("column_name", "normalized_value", "label", "num_scenarios"))


@wallet_query
def amount_consistency_check(tables: WalletTables) -> DataFrame:
    """Rows whose charged amount is not the original price minus the discount."""
    rows = tagged_rows(tables)
    expected = F.col("original_price") - F.coalesce(F.col("discount_value"), F.lit(0))
    return (rows.where(F.col("original_price").isNotNull() & F.col("charged_amount").isNotNull()
                       & (F.col("charged_amount") != expected))
            .select("source_table", "transaction_id", "original_price", "discount_value",
                    "charged_amount", (F.col("charged_amount") - expected).alias("difference")))


QUALITY = {
    "quarantine_transactions": quarantine_transactions,
    "ingest_transactions": ingest_transactions,
    "merge_transaction_years": merge_transaction_years,
    "transaction_quality_report": transaction_quality_report,
    "enriched_transactions": enriched_transactions,
    "distinct_transactions_both_years": distinct_transactions_both_years,
    "late_row_report": late_row_report,
    "duplicate_transaction_ids": duplicate_transaction_ids,
    "orphan_scenario_report": orphan_scenario_report,
    "scenario_label_variants": scenario_label_variants,
    "amount_consistency_check": amount_consistency_check,
}
