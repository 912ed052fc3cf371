"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters gets a rolling hash, and each window of ``WINDOW`` neighbouring
hashes keeps its smallest, the rightmost of equal ones. Two texts that share ``GRAM + WINDOW - 1``
characters in a row are sure to share a kept hash, and its position says where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.common import read_table

GRAM, WINDOW = 16, 35
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: Bytes of text that are compared in one task, about.
BLOCK_BYTES = 1 << 26
#: Low bits of a packed value, which hold the position in a segment of the text.
PLACE_BITS = 20


def gram_hashes(codes: np.ndarray, size: int = GRAM) -> np.ndarray:
    """Hash of every run of ``size`` (a power of two) codes, by joining runs of half the size."""
    hashes, run, power = (codes.astype(np.uint64) + np.uint64(1)) * MIX, 1, np.array([BASE])
    while run < size:
        hashes = hashes[:-run] * power + hashes[run:]
        power, run = power * power, 2 * run
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` neighbouring values."""
    run = 1
    while 2 * run <= size:
        values = np.minimum(values[:-run], values[run:])
        run *= 2
    return np.minimum(values[:len(values) - (size - run)], values[size - run:])


def winnow(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) kept of a whole text, in text order.

    A text shorter than a gram is one gram; null and empty texts keep nothing.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(codes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(codes) < GRAM:
        codes = np.concatenate([codes, np.full(GRAM - len(codes), 0x110000, np.uint32)])
    hashes = gram_hashes(codes)
    window, segment = min(WINDOW, len(hashes)), (1 << PLACE_BITS) - WINDOW
    low = np.uint64((1 << PLACE_BITS) - 1)
    kept = []
    for first in range(0, len(hashes) - window + 1, segment):
        part = hashes[first:first + segment + window - 1]
        backwards = low - np.arange(len(part), dtype=np.uint64)
        places = (low - (window_minima((part & ~low) | backwards, window) & low)).astype(np.int64)
        kept.append(first + places[np.flatnonzero(np.diff(places, prepend=-1))])
    positions = np.unique(np.concatenate(kept))
    return hashes[positions] & ~low, positions


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of two fingerprints that both have; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    either = len(a) + len(b) - both
    return both / either if either else 1.0


def digest(fingerprint: tuple[np.ndarray, np.ndarray]) -> str:
    """Short name of a fingerprint: hashes and positions in 32 hex digits."""
    hashes, positions = fingerprint
    return hashlib.sha256(hashes.tobytes() + positions.tobytes()).hexdigest()[:32]


def winnow_column(text: Column) -> Column:
    """Array column of (hash, position) kept of each text."""
    @F.pandas_udf("hashes array<long>, positions array<long>")
    def marks(texts: pd.Series) -> pd.DataFrame:
        found = [winnow(t) for t in texts]
        return pd.DataFrame({"hashes": [h.view(np.int64) for h, _ in found],
                             "positions": [p for _, p in found]})

    return F.arrays_zip(marks(text)["hashes"].alias("hash"), marks(text)["positions"].alias("position"))


def beside_next(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """Rows (block, extra, id, body) such that each document meets the next one in its block, and the number of blocks.

    Documents go by falling id and are cut into blocks of neighbouring ids. The first document of a
    block is repeated as the last row (``extra``) of the block before it, and the very first one
    closes the last block. So texts are shuffled once, whatever the number of documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("body"),
                       F.coalesce(F.col(id_column).cast("double"), F.lit(-inf)).alias("place"))
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    steps = [i / blocks for i in range(1, blocks)]
    cuts = rows.where("id is not null").approxQuantile("place", steps, 0.25 / blocks)
    rows = Bucketizer(splits=sorted({-inf, *(cuts or [0.0]), inf}), inputCol="place",
                      outputCol="block").transform(rows).drop("place")
    firsts = [(r.block, r.id) for r in
              rows.groupBy("block").agg(F.max("id").alias("id")).orderBy(F.desc("block")).collect()]
    if not firsts:
        return rows.select("block", F.lit(False).alias("extra"), "id", "body"), blocks
    before = [firsts[-1][0], *[block for block, _ in firsts[:-1]]]
    also = spark.createDataFrame([(b, i, to) for (b, i), to in zip(firsts, before)],
                                 f"block double, id {dict(rows.dtypes)['id']}, other double")
    copies = F.array(F.struct("block", F.lit(False).alias("extra")),
                     F.struct(F.col("other").alias("block"), F.lit(True).alias("extra")))
    one = F.array(F.struct("block", F.lit(False).alias("extra")))
    near = rows.alias("r").join(
        F.broadcast(also.alias("f")),
        (F.col("r.block") == F.col("f.block")) & F.col("r.id").eqNullSafe(F.col("f.id")), "left")
    return (near.select("r.block", "r.id", "r.body", "f.other")
            .select(F.explode(F.when(F.col("other").isNull(), one).otherwise(copies)).alias("to"), "id", "body")
            .select("to.block", "to.extra", "id", "body")), blocks


def compare_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edit of it, with their likeness.

    The edit replaces the last half of the text by as much of the start of the next document, by
    falling id; after the last comes the first. Null texts count as empty. Repeated ids follow each
    other by text; a null id comes last.
    """
    id_type = dict(docs.dtypes)[id_column]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            out = []
            for block, extra, key, body in batch.itertuples(index=False, name=None):
                marks = winnow(body) if not extra or waiting else None
                if waiting and waiting[0] == block:
                    _, old_key, old, old_marks = waiting
                    half = len(old) // 2
                    edited = old[:len(old) - half] + body[:half]
                    edited_marks = winnow(edited)
                    out.append((old_key, len(old),
                                hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                                digest(old_marks), digest(edited_marks),
                                likeness(old_marks[0], edited_marks[0]),
                                likeness(old_marks[0], marks[0])))
                waiting = None if extra else (block, key, body, marks)
            yield pd.DataFrame(out, columns=["id", "n_chars", "edited_sha256", "fingerprint",
                                             "edited_fingerprint", "near_edited", "near_next"])

    near, blocks = beside_next(docs, id_column, text_column)
    # Beyond the usual number of partitions, every block gets one.
    many = blocks > 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ((near.repartition(blocks, "block") if many else near.repartition("block"))
               .sortWithinPartitions("block", "extra", F.desc_nulls_last("id"), "body"))
    return ordered.mapInPandas(compare, f"id {id_type}, n_chars long, edited_sha256 string, "
                               "fingerprint string, edited_fingerprint string, near_edited double, "
                               "near_next double")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowing fingerprints of all documents and of their edited texts."""
    return compare_edits(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
