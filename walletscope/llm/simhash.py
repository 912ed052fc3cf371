"""SimHash near-duplicates: fingerprints of word shingles linked within a few differing bits.

The links are found by the generalised pigeonhole principle. The 64 bits are dealt into parts that
keep correlated bits together. When the thresholds of the parts add up to ``distance - parts + 1``,
two fingerprints within ``distance`` bits agree within the threshold in at least one part. A dynamic
programme picks the thresholds, and with them the number of parts, that cost least by the candidate
counts estimated on a sample; any choice finds every link.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.common import read_table, written
from walletscope.llm.components import connected_components

BITS = 64
WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42

#: Distinct fingerprints read to estimate bit correlations and candidate counts.
SAMPLE_SIZE = 4_096
#: Cost of shuffling one probe row, in compared pairs.
PROBE_COST = 150.0


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = WORD.findall(text.translate(LOWER)) if text else []
    if not words:
        return 0
    joined = " ".join(words).encode()
    ends = np.cumsum([len(w.encode()) if not w.isascii() else len(w) for w in words])
    ends += np.arange(len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last)],
                      dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for block in range(0, len(hashes), 65_536):
        part = hashes[block:block + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def simhash_column(text, shingle_words: int = 4):
    """Column expression of ``simhash`` over a text column."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _grouped_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bit positions into ``parts`` parts of equal width, correlated bits together."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    related = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for k in range(parts):
        width = len(free) // (parts - k)
        part = [free.pop(0)]
        while len(part) < width:
            best = max(free, key=lambda b: related[b, part].mean())
            free.remove(best)
            part.append(best)
        out.append(part)
    return out


def _part_costs(sample: np.ndarray, part: list[int], rows: int, most: int) -> list[float]:
    """Estimated cost of each threshold -1, 0 .. ``most`` on one part of the bits."""
    mask = np.uint64(sum(1 << b for b in part))
    values = sample & mask
    near = np.zeros(most + 1)
    for i in range(0, len(values), 512):
        apart = np.bitwise_count(values[i:i + 512, None] ^ values[None, :])
        near += [(apart <= t).sum() for t in range(most + 1)]
    pairs = max(1, len(values) * (len(values) - 1))
    costs, variants = [0.0], 0
    for t in range(most + 1):
        variants += math.comb(len(part), t)
        chance = max((near[t] - len(values)) / pairs, variants / 2.0 ** len(part))
        costs.append(rows * variants * PROBE_COST + rows * rows * chance)
    return costs


def pigeonhole_plan(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of each part to probe, the cheapest found for ``rows`` fingerprints."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    best: tuple[float, list] = (math.inf, [])
    for parts in range(1, distance + 2):
        budget = distance - parts + 1
        groups = _grouped_bits(bits.astype(float), parts)
        # state: sum of thresholds so far -> (cost, thresholds); -1 leaves a part out
        states: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            most = min(budget + parts - 1, 3)
            costs = _part_costs(sample, group, rows, most)
            grown: dict[int, tuple[float, list[int]]] = {}
            for (total, (cost, chosen)), t in itertools.product(states.items(), range(-1, most + 1)):
                option = (cost + costs[t + 1], [*chosen, t])
                if option < grown.get(total + t, (math.inf, [])):
                    grown[total + t] = option
            states = grown
        if budget in states and states[budget][0] < best[0]:
            masks = [sum(1 << b for b in group) for group in groups]
            best = (states[budget][0],
                    [(m, t) for m, t in zip(masks, states[budget][1]) if t >= 0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flips(mask: int, threshold: int) -> Iterable[int]:
    """Every change of up to ``threshold`` of the bits in ``mask``."""
    bits = [b for b in range(BITS) if mask >> b & 1]
    for n in range(threshold + 1):
        for chosen in itertools.combinations(bits, n):
            yield sum(1 << b for b in chosen)


def near_fingerprints(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values of column ``fp`` at most ``distance`` bits apart."""
    spark = fingerprints.sparkSession
    rows = fingerprints.count()
    sample = [r.fp for r in fingerprints.orderBy(F.xxhash64("fp")).limit(SAMPLE_SIZE).collect()]
    if rows < 2:
        return spark.createDataFrame([], "a long, b long")
    plan = pigeonhole_plan(np.array(sample, dtype=np.int64).view(np.uint64), rows, distance)
    entries = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(_signed(m)).alias("mask"))
                        for i, (m, _) in enumerate(plan)])
    flips = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(_signed(m)).alias("mask"),
                               F.lit(_signed(x)).alias("flip"))
                      for i, (m, t) in enumerate(plan) for x in _flips(m, t)])
    index = (fingerprints.select(F.col("fp").alias("b"), F.explode(entries).alias("e"))
             .select("b", "e.part", F.col("b").bitwiseAND(F.col("e.mask")).alias("signature")))
    probe = (fingerprints.select(F.col("fp").alias("a"), F.explode(flips).alias("e"))
             .select("a", "e.part", F.col("a").bitwiseAND(F.col("e.mask"))
                     .bitwiseXOR(F.col("e.flip")).alias("signature")))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return (probe.join(index, ["part", "signature"]).where((F.col("a") < F.col("b")) & close)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """(id, fp, component_id, first_fp) per document: its SimHash and the smallest id it is linked to.

    Documents link when their fingerprints differ in at most ``distance`` bits, and components
    follow links through any number of documents. Equal fingerprints meet in one group before any
    search, so a text copied a million times is searched once. Null and empty texts have
    fingerprint 0 and link like any other. A null id never names a component; where all ids of a
    group are null, component_id is null. Repeated rows keep their own result rows. ``first_fp`` is a
    fingerprint of the smallest id in the component, which tells components apart that share an id.
    """
    prints = written(docs.select(F.col(id_column).alias("id"),
                                 simhash_column(F.col(text_column), shingle_words).alias("fp")),
                     "simhash")
    groups = written(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "simhash-groups")
    found = connected_components(near_fingerprints(groups.select("fp"), distance), "a", "b")
    linked = found.join(groups, found.node == groups.fp).select("fp", "first_id", "component")
    lowest = linked.groupBy("component").agg(F.min(F.when(
        F.col("first_id").isNotNull(), F.struct("first_id", "fp"))).alias("lowest"))
    moved = written(linked.join(lowest, "component").select("fp", "lowest"), "simhash-linked")
    ids = written(groups.join(moved, "fp", "left")
                  .select("fp", F.coalesce("lowest", F.struct("first_id", "fp")).alias("lowest"))
                  .select("fp", F.col("lowest.first_id").alias("component_id"), F.col("lowest.fp").alias("first_fp")),
                  "simhash-components")
    return prints.join(ids, "fp").select("id", "fp", "component_id", "first_fp")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate component, the one with the smallest id.

    Rows without an id stay, as they can't be told apart. Different texts may share an id: each
    component keeps one row, whatever the other rows with its id are.
    """
    found = near_duplicates(docs.where(F.col(id_column).isNotNull()), id_column, text_column)
    first = (F.col("id") == F.col("component_id")) & (F.col("fp") == F.col("first_fp"))
    tally = found.groupBy("id").agg(F.count("*").alias("rows"), F.max(first).alias("repeats"))
    special = written(tally.where("rows > 1 or not repeats").select("id", "repeats"), "simhash-dropped")
    stays = docs.join(special, docs[id_column] == special["id"], "left_anti")
    repeats = special.where("repeats")
    if repeats.isEmpty():
        return stays
    name = "fp_" + "_".join(docs.columns)
    again = docs.join(repeats, docs[id_column] == repeats["id"], "left_semi").withColumn(
        name, simhash_column(F.col(text_column)))
    kept = found.where(first).join(repeats, "id", "left_semi").select("id", "fp")
    again = again.join(kept, (again[id_column] == kept["id"]) & (again[name] == kept["fp"]), "left_semi")
    return stays.unionByName(again.dropDuplicates([id_column, name]).drop(name))
