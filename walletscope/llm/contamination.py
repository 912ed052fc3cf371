"""Benchmark decontamination: test items found in training texts through a BM25 index.

The items are the indexed documents and every passage of a training text is a query. An item's
scores are divided by its score for its own text, so one threshold serves all items. Block-max
bounds rule out most passages at once; block-max WAND retrieves all items above the threshold for
the others, and word sequences of the whole item, or of its question and answer, confirm each of them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from itertools import repeat
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.common import read_table, written

#: Share of its own score that an item must reach, and share of word sequences that must agree.
THRESHOLD, OVERLAP = 0.75, 0.8
SHINGLE_WORDS = 5
#: Items of one index; larger benchmarks are searched index by index.
INDEX_ITEMS = 20_000
#: Words looked at together.
CHUNK_WORDS = 100_000
K1, B = 1.2, 0.75

WORDS = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
#: Number of items with words, their mean length, and the number of items that hold each word.
Totals = tuple[int, float, tuple[tuple[str, int], ...]]
MATCHES = "array<struct<item_id: long, score: double, question: double, answer: double>>"


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*[words[i:] for i in range(size)]))


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of the part's word sequences in the passage.

    Sequences have five words, in short parts fewer, so that one changed word costs a fifth at most
    from eleven words on. Pairs are the shortest, as they still tell the order of words.
    """
    size = min(SHINGLE_WORDS, len(part), max(2, (len(part) + 1) // 6))
    if not size:
        return 1.0
    own = shingles(part, size)
    return len(own & shingles(passage, size)) / len(own)


class ItemIndex:
    """BM25 postings of test items with the largest weight of each term per block of items.

    ``totals`` are those of the whole benchmark if ``items`` are a part of it.
    """

    def __init__(self, items: tuple[tuple[int, str], ...], totals: Totals | None = None, blocks: int = 64):
        bags = [(i, text, words_of(text)) for i, text in items]
        bags = [x for x in bags if x[2]]
        if totals:
            count, mean, held = totals[0], totals[1], dict(totals[2])
        else:
            count, mean = len(bags), sum(len(words) for _, _, words in bags) / max(1, len(bags))
            held = Counter(w for _, _, words in bags for w in set(words))
        # items with the same frequent words side by side keep the bounds of their block low
        bags.sort(key=lambda x: (sorted(set(x[2]), key=lambda w: (-held[w], w))[:3], x[0]))
        self.ids = [i for i, _, _ in bags]
        self.parts = []
        self.terms: dict[str, int] = {}
        self.postings: list[tuple[list[int], list[float]]] = []
        for n, (_, text, words) in enumerate(bags):
            *question, answer = [s for s in SENTENCE_END.split(text.strip()) if words_of(s)]
            self.parts.append((words, words_of(" ".join(question)) or words_of(answer), words_of(answer)))
            weights = {w: log(1 + (count - held[w] + 0.5) / (held[w] + 0.5)) * k * (K1 + 1)
                       / (k + K1 * (1 - B + B * len(words) / mean)) for w, k in Counter(words).items()}
            whole = sum(weights.values())
            for w, weight in weights.items():
                term = self.terms.setdefault(w, len(self.terms))
                if term == len(self.postings):
                    self.postings.append(([], []))
                self.postings[term][0].append(n)
                self.postings[term][1].append(weight / whole)
        block = self.block = -(-len(bags) // blocks) or 1
        self.longest = max([32, *(len(words) for _, _, words in bags)])
        self.bounds = np.zeros((len(self.terms), -(-len(bags) // block) or 1), dtype=np.float32)
        for term, (where, weights) in enumerate(self.postings):
            np.maximum.at(self.bounds[term], np.array(where) // block, weights)
        self.most = self.bounds.max(axis=1, initial=0.0)

    def search(self, terms: list[int], least: float = THRESHOLD) -> list[tuple[int, float]]:
        """(item number, score) of every item that scores ``least`` or more, by block-max WAND."""
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]  # item, place in postings, term
        found = []

        def forward(cursor: list, item: int) -> None:
            where = self.postings[cursor[2]][0]
            cursor[1] = bisect_left(where, item, cursor[1])
            cursor[0] = where[cursor[1]] if cursor[1] < len(where) else -1

        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for at, (item, _, term) in enumerate(cursors):
                bound += self.most[term]
                if bound >= least:
                    pivot = item
                    break
            if pivot is None:
                break
            while at + 1 < len(cursors) and cursors[at + 1][0] == pivot:
                at += 1
            block = pivot // self.block
            if sum(self.bounds[c[2], block] for c in cursors[:at + 1]) < least:
                target = (block + 1) * self.block
                if at + 1 < len(cursors):
                    target = min(target, cursors[at + 1][0])
                target = max(target, pivot + 1)
            else:
                target = pivot
                if cursors[0][0] == pivot:
                    score = sum(self.postings[t][1][place] for _, place, t in cursors[:at + 1])
                    if score >= least:
                        found.append((pivot, score))
                    target = pivot + 1
            for cursor in cursors[:at + 1]:
                if cursor[0] < target:
                    forward(cursor, target)
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def passages(self, texts: list[list[str]]) -> dict[tuple[int, int], list[int]]:
        """Distinct terms of the passages, as (text, passage), that some block's bound lets through.

        Passages are twice as long as the longest item and start at every such length, so each
        place where an item may stand lies whole in one of them.
        """
        terms = [np.array(list(map(self.terms.get, words, repeat(-1))), dtype=np.int64)
                 for words in texts]
        firsts = np.cumsum([0, *[len(t) // self.longest + 2 for t in terms]])
        keys = []
        for first, t in zip(firsts, terms):
            place = np.flatnonzero(t >= 0)
            start = first + 1 + place // self.longest
            keys += [start * len(self.terms) + t[place], (start - 1) * len(self.terms) + t[place]]
        keys = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
        if not len(keys):
            return {}
        where, term = np.divmod(keys, len(self.terms))
        starts = np.flatnonzero(np.diff(where, prepend=-1))
        bounds = np.add.reduceat(self.bounds[term], starts).max(axis=1)
        ends = np.append(starts[1:], len(keys))
        out = {}
        for i in np.flatnonzero(bounds >= THRESHOLD - 1e-4):
            text = int(np.searchsorted(firsts, where[starts[i]], side="right")) - 1
            out[text, int(where[starts[i]] - firsts[text]) - 1] = term[starts[i]:ends[i]].tolist()
        return out

    def matches(self, texts: list[list[str]]) -> list[list[dict]]:
        """Confirmed items of each text, each once with its best score."""
        best: list[dict[int, dict]] = [{} for _ in texts]
        for (text, passage), terms in self.passages(texts).items():
            start = max(0, passage * self.longest)
            words = None
            for item, score in self.search(terms):
                words = words or texts[text][start:(passage + 2) * self.longest]
                whole, question, answer = (overlap(part, words) for part in self.parts[item])
                known = best[text].get(item)
                if max(whole, min(question, answer)) >= OVERLAP and (not known or known["score"] < score):
                    best[text][item] = {"item_id": self.ids[item], "score": float(score),
                                        "question": question, "answer": answer}
        return [[found[i] for i in sorted(found)] for found in best]


@lru_cache(maxsize=4)
def _index(items: tuple[tuple[int, str], ...], totals: Totals | None) -> ItemIndex:
    return ItemIndex(items, totals)


def matches_column(text: Column, items: tuple[tuple[int, str], ...], totals: Totals | None = None) -> Column:
    """Array column of the test items that each whole text contains."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                               ("question", pa.float64()), ("answer", pa.float64())]))

    @F.arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        index, out, chunk, size = _index(items, totals), [], [], 0
        for text in texts:
            chunk.append(words_of(text.as_py()))
            size += len(chunk[-1])
            if size >= CHUNK_WORDS:
                out += index.matches(chunk)
                chunk, size = [], 0
        return pa.array(out + index.matches(chunk), kind)

    return matches(text)


def _totals(items: DataFrame) -> Callable[[int], Totals]:
    """Totals over all ``items`` (columns part and t) for each part, with the words of that part only."""
    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([words_of(t.as_py()) for t in texts], pa.list_(pa.string()))

    bags = written(items.select("part", split("t").alias("words")).where("size(words) > 0"), "benchmark-words")
    count, mean = bags.agg(F.count("*"), F.avg(F.size("words"))).first()
    held = written(bags.select("part", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
                   .agg(F.count("*").alias("held"), F.collect_set("part").alias("parts")), "benchmark-totals")
    return lambda part: (count, mean or 1.0, tuple(sorted(
        (r.word, r.held) for r in held.where(F.array_contains("parts", part)).collect())))


def with_matches(docs: DataFrame, items: DataFrame, column: str, text_column: str = "text",
                 item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with the array ``column`` of the test items that each text contains.

    Items without words match nothing; null and empty texts contain nothing. A benchmark of more than ``INDEX_ITEMS``
    items is searched part by part: only one part is on the driver and in the tasks at a time, and its matches are
    written before the next. Scores are those of one index, as all parts take the totals of the whole benchmark.
    """
    bare = items.select(F.col(item_column).cast("long").alias("i"), F.col(item_text).alias("t")).where("t is not null")
    parts = -(-bare.count() // INDEX_ITEMS)
    bare = bare.withColumn("part", F.pmod(F.xxhash64("i", "t"), F.lit(max(parts, 1))).cast("int"))

    def items_of(part: int) -> tuple[tuple[int, str], ...]:
        return tuple(sorted(((r.i, r.t) for r in bare.where(F.col("part") == part).collect()), key=str))

    if parts <= 1:
        return docs.withColumn(column, matches_column(F.col(text_column), items_of(0)))
    totals, row = _totals(bare), "row_" + "_".join(docs.columns)
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = None
    for part in range(parts):
        own = rows.select(row, matches_column(F.col(text_column), items_of(part), totals(part)).alias("own"))
        own = written(own.where(F.size("own") > 0), "benchmark-matches")
        found = own if found is None else found.unionByName(own)
    found = found.groupBy(F.col(row).alias("_" + row)).agg(F.array_sort(F.flatten(F.collect_list("own"))).alias("own"))
    nothing = F.array().cast(MATCHES)
    return rows.join(found, F.col(row) == F.col("_" + row), "left").select(
        *docs.columns, F.coalesce("own", nothing).alias(column))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item it contains, with score and overlaps."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_matches(docs, read_table(spark, tables_dir, "benchmark"), "found")
    return found.select("doc_id", F.inline("found"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no test item, with all their columns."""
    name = "matches_" + "_".join(docs.columns)
    return with_matches(docs, items, name, text_column).where(F.size(name) == 0).drop(name)
