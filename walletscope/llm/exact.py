"""Exact de-duplication of a stream of documents that remembers every text it has ever seen.

The stream keeps one small entry for each different text in Spark's state store on disk: the digest, how many rows
had it, and the row with the largest id together with where its text stands (file and row). Entries never expire, so a
text that comes back after years is still found, and a stopped or repeated run goes on from its last batch.

A digest that was seen more than once is a hit. The whole texts of all hits are compared, so rows count as copies only
if every byte agrees; should two different texts ever share a digest, their rows are grouped by the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.common import read_table, written
from walletscope.operators.combine import checked_broadcast
from walletscope.session import fresh_work_path

#: Settings of the state store while a stream runs: on disk, where every partition takes only the space it needs.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Hits that are broadcast at most (about 200 bytes each); more of them are joined by a shuffle.
MOST_HITS = 200_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def located(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(digest, row, text) of a DataFrame or stream read from Parquet files; a null text counts as an empty one.

    ``row`` holds the id and where the row stands, so rows of equal ids stay apart.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    row = F.struct(F.col(id_column).alias("id"), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return docs.select(text_digest(text).alias("digest"), row.alias("row"), text.alias("text"))


def seen_texts(stream: DataFrame, state_dir: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Take in the files that are new in ``stream``, and return all entries: digest, copies and the row that stays.

    ``state_dir`` holds the entries. The next call with the same folder goes on from them.
    """
    spark = stream.sparkSession
    entries = located(stream, id_column, text_column).groupBy("digest").agg(
        F.count("*").alias("copies"), F.max("row").alias("keep"))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        (entries.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_dir)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.format("statestore").load(state_dir).select(
        "key.digest", F.col("value.count").alias("copies"), F.col("value.max").alias("keep"))


def exact_groups(docs: DataFrame, seen: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: id, digest, keep_id, copies and kept.

    ``docs`` are the rows that ``seen_texts`` has taken in. Of equal texts the row with the largest id stays (null ids
    come last, equal ids go by file and row); ``keep_id`` is its id and ``copies`` the number of rows with the text.
    """
    rows = located(docs, id_column, text_column)
    hits = written(seen.where("copies > 1"), "repeated-texts")
    near = checked_broadcast(hits, MOST_HITS)
    texts = rows.join(checked_broadcast(hits.select("digest"), MOST_HITS), "digest").select("digest", "text").distinct()
    clashes = written(texts.groupBy("digest").count().where("count > 1").select("digest"), "digest-clashes")
    if clashes.isEmpty():
        judged = rows.drop("text").join(near, "digest", "left")
    else:
        apart = rows.join(checked_broadcast(clashes, MOST_HITS), "digest")
        own = apart.groupBy("digest", "text").agg(F.count("*").alias("copies"), F.max("row").alias("keep"))
        judged = (rows.join(clashes, "digest", "left_anti").drop("text").join(near, "digest", "left")
                  .unionByName(apart.join(own, ["digest", "text"]).drop("text")))
    alone = F.col("keep").isNull()
    return judged.select(
        F.col("row.id").alias("id"), "digest",
        F.when(alone, F.col("row.id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"), (alone | F.col("row").eqNullSafe(F.col("keep"))).alias("kept"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: which document of its text stays, and how many have the text."""
    docs = read_table(spark, tables_dir, "documents")
    # A stream takes a pattern where the table may be one file or a folder.
    stream = spark.readStream.schema(docs.schema).parquet(f"{tables_dir}/documents.parque[t]")
    found = exact_groups(docs, seen_texts(stream, fresh_work_path(spark, "seen-texts")))
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("copies").alias("group_size"), "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
