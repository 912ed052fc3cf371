"""Removal of long byte strings that occur more than once in a corpus.

Equal strings are neighbours in the sorted suffixes of all texts. A difference cover keeps the sort small:

1. Of every ``PERIOD`` places of a text, those in ``COVER`` are samples. Any two strings of ``length`` bytes
   hold a sample at the same distance from their starts, with ``length - PERIOD + 1`` bytes or more after it.
2. Samples are sorted by the name of those bytes. Names are digests, and the digest of a longer string comes
   from the same running sums, so no further rounds of sorting are needed to name it.
3. The other suffixes are placed by their samples: only strings around a sample whose name has a neighbour
   can be repeated. If all bytes around two samples agree, so do all the strings there.
4. The strings around the remaining samples are sorted and compared with their neighbours one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from walletscope.llm.common import read_table, written

LENGTH = 400
#: Every difference modulo ``PERIOD`` is the difference of two members of ``COVER``.
PERIOD, COVER = 133, (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
#: Parts that the samples are sorted in, by name; the disk holds one part at a time.
PARTS = 2
#: Places of a text looked at together.
STEP = PERIOD * 4_096
#: Odd factors of the two digests.
FACTORS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@lru_cache(maxsize=2)
def _weights(which: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random value of each byte, and the powers of a factor and of its inverse."""
    size, factor = STEP + 2 * LENGTH + PERIOD, FACTORS[which]
    powers = [np.cumprod(np.array([1] + [f] * size, dtype=np.uint64)) for f in (factor, pow(factor, -1, 1 << 64))]
    return np.random.default_rng(which).integers(0, 1 << 64, 256, dtype=np.uint64), *powers


def digests(data: np.ndarray, first: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
    """Digest of ``data[first:end]`` for every pair; equal strings have equal digests anywhere."""
    values, powers, inverse = _weights(which)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return ((sums[end] - sums[first]) * inverse[first]).view(np.int64)


@lru_cache(maxsize=1)
def _cover() -> np.ndarray:
    return (np.arange(0, STEP, PERIOD)[:, None] + np.array(COVER)).ravel()


def samples(data: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """(place, name, around) of the samples of a text, a stretch of it at a time.

    A sample stands for the strings that start at its place or up to ``PERIOD - 1`` bytes before. ``name`` is
    the digest of the bytes they share and ``around`` that of all their bytes and of the sample's place there.
    """
    shared = length - PERIOD + 1
    for start in range(0, len(data) - shared + 1, STEP) if len(data) >= length else ():
        low = max(0, start - PERIOD + 1)
        part = data[low:start + STEP + length]
        places = start + _cover()[:np.searchsorted(_cover(), len(data) - shared - start, side="right")]
        first, last = np.maximum(places - PERIOD + 1, 0), np.minimum(places, len(data) - length)
        around = digests(part, first - low, last - low + length, 1)
        yield (places, digests(part, places - low, places - low + shared),
               around + (places - first) * PERIOD + last - first)


def _table(batch: pa.RecordBatch, rows: list[int], columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    """id and content of the rows, each repeated for its values in ``columns``."""
    sizes = [len(x) for x in next(iter(columns.values()))]
    keys = batch.select(["id", "content"]).take(pa.array(np.repeat(np.array(rows, dtype=np.int64), sizes)))
    values = [pa.array(np.concatenate([np.zeros(0, np.int64), *v]), pa.int64()) for v in columns.values()]
    return pa.RecordBatch.from_arrays([*keys.columns, *values], names=["id", "content", *columns])


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)


def _samples(length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("place", "name", "around")
        for batch in batches:
            rows, parts, held = [], [], 0
            for row, text in enumerate(batch["body"]):
                for part in samples(_bytes(text), length):
                    rows.append(row)
                    parts.append(part)
                    held += len(part[0])
                    if held >= STEP:
                        yield _table(batch, rows, dict(zip(names, zip(*parts))))
                        rows, parts, held = [], [], 0
            if rows:
                yield _table(batch, rows, dict(zip(names, zip(*parts))))
    return found


def _strings(length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, ranges) in enumerate(zip(batch["body"], batch["ranges"])):
                data, pairs = _bytes(text), np.array([(r["first"], r["last"]) for r in ranges.as_py()])
                edges = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(edges, pairs[:, 0], 1)
                np.add.at(edges, np.minimum(pairs[:, 1], len(data) - length) + 1, -1)
                starts = np.flatnonzero(np.cumsum(edges))
                for low in range(0, len(data), STEP):
                    own = starts[np.searchsorted(starts, low):np.searchsorted(starts, low + STEP)]
                    if len(own):
                        part, at = data[low:low + STEP + length], own - low
                        yield _table(batch, [row], {"start": [own], "one": [digests(part, at, at + length)],
                                                    "two": [digests(part, at, at + length, 1)]})
    return found


def _same(a: DataFrame, b: DataFrame):
    return a["id"].eqNullSafe(b["id"]) & (a["content"] == b["content"])


def _neighbours(column: str, order: WindowSpec) -> tuple[Column, Column]:
    """Whether the row before, and the row after, has the same value."""
    return tuple(F.coalesce(near(column).over(order) == F.col(column), F.lit(False)) for near in (F.lag, F.lead))


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, content, first, last): the starts of strings of ``length`` bytes that occur elsewhere.

    ``last`` may lie beyond the last start that the text has room for.
    ``docs`` has id, content (a hash that tells rows of one id apart, 0 for other rows) and body. Each sample is shuffled once, by
    name. However often a text is copied, its samples have many names, which go to different tasks. Strings
    at the same place modulo ``PERIOD`` share a sample for every member of ``COVER``; that for 0 is enough.
    """
    key = f"id {dict(docs.dtypes)['id']}, content long"
    found = docs.where(F.octet_length("body") >= length).mapInArrow(
        _samples(length), f"{key}, place long, name long, around long")
    order = Window.partitionBy("name").orderBy("around")
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = _neighbours("around", order)
    phase = F.col("place") % PERIOD
    shared = reduce(DataFrame.unionByName, [written(
        found.where(F.pmod("name", F.lit(PARTS)) == part)
        .select("*", (before | after).alias("whole"), before.alias("again"),
                     (F.first("around").over(everywhere) != F.last("around").over(everywhere)).alias("mixed"),
                     F.min(phase).over(everywhere).alias("least"), F.max(phase).over(everywhere).alias("most"))
        .where("(whole or mixed) and (least = 0 or least < most)")
        .select("id", "content", F.col("place").cast("int"), "whole", F.expr("mixed and not again").alias("unsure")),
        "shared-samples") for part in range(PARTS)])
    shared = shared.select("*", F.greatest(F.col("place") - PERIOD + 1, F.lit(0)).alias("first"),
                           F.col("place").alias("last"))
    unsure = written(shared.where("unsure").groupBy("id", "content")
                     .agg(F.collect_list(F.struct("first", "last")).alias("ranges")), "unsure-samples")
    strings = (docs.join(unsure, _same(docs, unsure)).select(docs["id"], docs["content"], "body", "ranges")
               .dropDuplicates(["id", "content"])
               .mapInArrow(_strings(length), f"{key}, start long, one long, two long"))
    before, after = _neighbours("two", Window.partitionBy("one").orderBy("two"))
    single = written(strings.select("id", "content", F.col("start").cast("int"), (before | after).alias("repeated"))
                     .where("repeated").drop("repeated"), "repeated-strings")
    return shared.where("whole").select("id", "content", "first", "last").unionByName(
        single.select("id", "content", F.col("start").alias("first"), F.col("start").alias("last")))


def remove_ranges(data: bytes, ranges: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """(rest of the text, number of runs removed) without the windows that start in ``ranges``."""
    kept, at, runs, end = [], 0, 0, -1
    for first, last in sorted(ranges):
        if first > end:
            kept.append(data[at:first])
            runs += 1
        end = max(end, min(last + length, len(data)))
        at = end
    return b"".join([*kept, data[at:]]), runs


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """(id, n_bytes, n_runs, rest): every text without the bytes of strings that start elsewhere too.

    A string of ``length`` bytes counts as repeated wherever else it starts, in the same text too,
    and all its occurrences go. Texts are UTF-8; null ones are empty. ``rest`` is binary, as a cut
    may split a character. Rows that repeat id and text are copies of each other.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("body"))
    twice = written(rows.groupBy("id").count().where("count > 1")
                    .select(F.col("id").alias("own"), F.lit(True).alias("again")), "repeated-ids")
    rows = rows.join(twice, rows["id"].eqNullSafe(twice["own"]), "left").select(
        "id", F.when(F.col("again"), F.xxhash64("body")).otherwise(0).alias("content"), "body")
    found = (repeated_ranges(rows, length).groupBy("id", "content")
             .agg(F.collect_set(F.struct("first", "last")).alias("ranges")))
    found = written(found, "repeated-ranges")

    @F.pandas_udf("n_runs long, rest binary")
    def cut(bodies: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(bodies, ranges):
            pairs = [] if own is None else [(r["first"], r["last"]) for r in own]
            rest, runs = remove_ranges(text.encode("utf-8", "replace"), pairs, length)
            out.append((runs, rest))
        return pd.DataFrame(out, columns=["n_runs", "rest"])

    joined = rows.join(found, _same(rows, found), "left").select(rows["id"], "body", "ranges")
    return joined.select("id", F.octet_length("body").cast("long").alias("n_bytes"),
                         cut("body", "ranges").alias("cut")).select("id", "n_bytes", "cut.*")


def repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much repeated text was removed and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes",
                        (F.col("n_bytes") - F.octet_length("rest")).alias("n_removed"),
                        F.col("n_runs").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))
