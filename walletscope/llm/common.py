"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscope.session import fresh_work_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: Setting that deletes the shuffle files of a query as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation, and gives the
    planner real sizes: it can broadcast a small table and split a hot key of a large one. The shuffle
    files behind the table go at once, so the disk holds those of one step and not of all.
    """
    spark = df.sparkSession
    path, before = fresh_work_path(spark, name), spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
