"""The wallet star schema: declared schemas and loading.

Facts come one table per calendar year; four small dimensions label them.
Readers pass the folder that holds ``<table>.parquet`` files (or directories).
"""

from __future__ import annotations

import functools

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("scenario_id", T.LongType()),
    T.StructField("payment_channel_id", T.LongType()),
    T.StructField("promotion_id", T.LongType()),
    T.StructField("platform_id", T.LongType()),
    T.StructField("status_id", T.LongType()),
    T.StructField("original_price", T.LongType()),
    T.StructField("discount_value", T.LongType()),
    T.StructField("charged_amount", T.LongType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

SCENARIO_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
])
PAYMENT_CHANNEL_SCHEMA = T.StructType([
    T.StructField("payment_channel_id", T.LongType()),
    T.StructField("payment_method", T.StringType()),
])
PLATFORM_SCHEMA = T.StructType([
    T.StructField("platform_id", T.LongType()),
    T.StructField("payment_platform", T.StringType()),
])
STATUS_SCHEMA = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("status_description", T.StringType()),
])

FACT_TABLES = {2019: "fact_transaction_2019", 2020: "fact_transaction_2020"}
DIMENSION_SCHEMAS = {
    "dim_scenario": SCENARIO_SCHEMA,
    "dim_payment_channel": PAYMENT_CHANNEL_SCHEMA,
    "dim_platform": PLATFORM_SCHEMA,
    "dim_status": STATUS_SCHEMA,
}

# Status 1 is a successful transaction.
SUCCESS_STATUS = 1


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# A value of each type that no table holds. It stands in for a column that a file lacks.
ABSENT = {"bigint": "-9223372036854775807L", "string": "'\uffff absent'", "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00'"}


def _rows_lacking(spark: SparkSession, path: str, fields: list[T.StructField]) -> DataFrame:
    """``file`` of each row whose file lacks one of the columns.

    Files are read with a default in place of columns they lack, and searched for these defaults.
    """
    absent = {f.name: ABSENT[f.dataType.simpleString()] for f in fields}
    defaults = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": absent[f.name]}) for f in fields])
    anywhere = " or ".join(f"{name} = {value}" for name, value in absent.items())
    return spark.read.schema(defaults).parquet(path).where(anywhere).select(F.col("_metadata.file_path").alias("file"))


def _incomplete_file(spark: SparkSession, path: str, schema: T.StructType) -> str | None:
    """A file of the table that lacks a declared column, if there is one.

    The statistics in the footers rule out all complete files, so no data of them is read. Spark doesn't
    compare times without a zone with the statistics; these columns are read, but alone, as they would
    have all others read too. A column of another type fails the search, with the name of its file.
    """
    timed = [f for f in schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    others = [f for f in schema.fields if f not in timed]
    parts = [_rows_lacking(spark, path, fields) for fields in (others, timed) if fields]
    try:
        return functools.reduce(DataFrame.union, parts).agg(F.min("file")).first()[0]
    except Py4JJavaError as error:
        reason = error.java_exception.getMessage()
        if "DATA_TYPE_MISMATCH" not in reason:
            raise
        raise SchemaMismatch(reason) from error


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, failing on a missing column or type change.

    The stored schema is checked against the declaration, in every file if there are several
    (from the footers, no data read), and the declared columns are selected.
    """
    stored_df = spark.read.parquet(path)
    stored_types = {f.name: f.dataType for f in stored_df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in stored_types:
            problems.append(f"missing column {f.name}")
        elif stored_types[f.name] != f.dataType:
            problems.append(f"{f.name} is {stored_types[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    if len(stored_df.inputFiles()) > 1 and (name := _incomplete_file(spark, path, schema)):
        raise SchemaMismatch(f"{name}: lacks a column of {', '.join(schema.names)}")
    return stored_df.select(*schema.names)


# Attribute name -> (table name, declared schema).
TABLE_ATTRIBUTES = {
    "fact_2019": (FACT_TABLES[2019], FACT_SCHEMA),
    "fact_2020": (FACT_TABLES[2020], FACT_SCHEMA),
    "scenario": ("dim_scenario", SCENARIO_SCHEMA),
    "payment_channel": ("dim_payment_channel", PAYMENT_CHANNEL_SCHEMA),
    "platform": ("dim_platform", PLATFORM_SCHEMA),
    "status": ("dim_status", STATUS_SCHEMA),
}


class WalletTables:
    """The six tables of one wallet data set, as lazy DataFrames.

    Pass DataFrames directly, or a ``source`` folder (with ``spark``) from which
    each table is opened the first time a job uses it, so a job lists and checks
    only the tables it reads.
    """

    def __init__(self, fact_2019: DataFrame | None = None, fact_2020: DataFrame | None = None,
                 scenario: DataFrame | None = None, payment_channel: DataFrame | None = None,
                 platform: DataFrame | None = None, status: DataFrame | None = None,
                 source: str | None = None, spark: SparkSession | None = None):
        given = dict(fact_2019=fact_2019, fact_2020=fact_2020, scenario=scenario,
                     payment_channel=payment_channel, platform=platform, status=status)
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._checked: dict[str, DataFrame] = {}
        self._bases: dict[str, DataFrame] | None = None
        self.source = source
        self._spark = spark
        if source is None and len(self._frames) < len(TABLE_ATTRIBUTES):
            missing = sorted(set(TABLE_ATTRIBUTES) - set(self._frames))
            raise ValueError(f"tables missing and no source folder: {missing}")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_ATTRIBUTES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            table, schema = TABLE_ATTRIBUTES[name]
            frames[name] = read_declared(self.spark, table_path(self.source, table), schema)
        return frames[name]

    @property
    def spark(self) -> SparkSession:
        if self._spark is None:
            self._spark = next(iter(self._frames.values())).sparkSession
        return self._spark

    def fact(self, year: int) -> DataFrame:
        return {2019: self.fact_2019, 2020: self.fact_2020}[year]

    def named_facts(self) -> dict[str, DataFrame]:
        return {FACT_TABLES[2019]: self.fact_2019, FACT_TABLES[2020]: self.fact_2020}

    def small(self, name: str) -> DataFrame:
        """A dimension hinted for broadcast once its row count has been checked.

        The check runs once per table set; a dimension above the limit is
        returned unhinted and joins by shuffle.
        """
        from walletscope.operators.combine import checked_broadcast

        if name not in self._checked:
            attribute = {table: attr for attr, (table, _) in TABLE_ATTRIBUTES.items()}[name]
            self._checked[name] = checked_broadcast(getattr(self, attribute))
        return self._checked[name]


    def reuse_bases(self) -> WalletTables:
        """Let jobs run on this table set share their intermediate tables.

        Once enabled, a base built by one job (see :meth:`base`) is checkpointed
        to the shared folder and handed to every later job that asks for it, so
        a suite of reports scans and aggregates the facts once per base.
        """
        if self._bases is None:
            self._bases = {}
        return self

    def base(self, name: str, build, compact=None) -> DataFrame:
        """The intermediate table ``name``: built lazily, or shared when bases are reused.

        ``compact`` makes a table smaller before it is stored, where that is not worth it for one job.
        """
        if self._bases is None:
            return build()
        if name not in self._bases:
            built = build() if compact is None else compact(build())
            self._bases[name] = built.checkpoint(eager=True)
        return self._bases[name]


def load_wallet_tables(spark: SparkSession, tables_dir: str) -> WalletTables:
    """The wallet tables under ``<tables_dir>/<name>.parquet``, each opened on first use
    with its declared schema."""
    return WalletTables(source=tables_dir, spark=spark)


def wallet_query(fn):
    """Turn ``fn(tables)`` into a job ``fn(spark, tables_dir)``.

    The original stays reachable as ``job.on_tables(tables, ...)`` so callers and
    tests can pass DataFrames they built themselves.
    """
    @functools.wraps(fn)
    def job(spark: SparkSession, tables_dir: str, *args, **kwargs) -> DataFrame:
        return fn(load_wallet_tables(spark, tables_dir), *args, **kwargs)

    job.on_tables = fn
    return job
