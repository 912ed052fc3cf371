"""Text quality scores from histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.common import read_table

#: Labelled documents the trees are fitted on at most: those with the smallest hash of their id.
TRAINING_ROWS = 20_000
#: Score from which a document counts as good.
GOOD = 0.7

OTHER, LOWER, UPPER, DIGIT, BLANK, LINE, COMMON, SHOUT, BAR, SIGN = range(10)


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Class of every 16-bit code unit."""
    classes = np.full(65_536, OTHER, dtype=np.uint8)
    for code in range(65_536):
        c = chr(code)
        if c.islower():
            classes[code] = LOWER
        elif c.isupper():
            classes[code] = UPPER
        elif c.isdigit():
            classes[code] = DIGIT
    for marks, kind in ((" \t\r", BLANK), ("\n", LINE), (".,;:'\"()-", COMMON), ("!?", SHOUT),
                        ("|", BAR), ("#$%&*@^~<>=+_/\\{}[]", SIGN)):
        classes[[ord(c) for c in marks]] = kind
    return classes


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text: character classes, word variety, repeats and lines."""
    text = text or ""
    codes = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), dtype="<u2")
    kinds = np.bincount(_character_classes()[codes], minlength=10) / max(1, len(codes))
    words = text.split()
    lines = text.split("\n")
    n = max(1, len(words))
    repeats = sum(map(eq, words, islice(words, 1, None)))
    return [*kinds.tolist(), float(np.log1p(len(text))), len(text) / n, len(set(words)) / n,
            repeats / n, len(words) / len(lines), len(set(lines)) / len(lines)]


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of one depth as flat arrays; row = tree, column = node or leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics, all rows walking a tree at once."""
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4,
               bins: int = 64, rate: float = 0.15, smooth: float = 5.0) -> Forest:
    """Boost trees on the logistic loss, choosing splits from histograms of binned statistics.

    Without rows, every score is 1: nothing speaks against any text.
    """
    inner = 2 ** depth - 1
    empty = Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), 40.0)
    if not len(rows):
        return empty
    cuts = [np.unique(np.quantile(col, np.linspace(0, 1, bins + 1)[1:-1])) for col in rows.T]
    binned = np.stack([np.searchsorted(c, col, side="left") for c, col in zip(cuts, rows.T)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(rows), base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            gains, splits = np.full(width, 1e-6), np.full((width, 2), -1)
            for f, column in enumerate(binned):
                place = (node - first) * bins + column
                g = np.bincount(place, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(place, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth)
                        - g_all ** 2 / (h_all + smooth))[:, :len(cuts[f])]
                if gain.shape[1]:
                    top = gain.argmax(axis=1)
                    better = gain[np.arange(width), top] > gains
                    gains[better] = gain[np.arange(width), top][better]
                    splits[better] = np.stack([np.full(width, f), top], axis=1)[better]
            for k, (f, cut) in enumerate(splits):
                if f >= 0:
                    feature[first + k], threshold[first + k] = f, cuts[f][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        place = node - inner
        leaf = rate * (np.bincount(place, slope, inner + 1)
                       / (np.bincount(place, bend, inner + 1) + smooth))
        total += leaf[place]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Forest(np.array(features), np.array(thresholds), np.array(leaves), base)


def score_column(text: Column, forest: Forest) -> Column:
    """Quality score (0 to 1) of a text column; null texts score like empty ones."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(t) for t in texts]).reshape(len(texts), -1)
        return pd.Series(forest.score(rows))

    return scores(text)


def train_on_labels(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                    id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "quality", rows: int = TRAINING_ROWS) -> Forest:
    """Fit a forest on labelled documents, on ``rows`` of them at most.

    ``learn_from`` is a condition on the labels table. The rows with the smallest hash of their id
    are taken, so the choice neither depends on the order of the tables nor on their size. Rows
    whose id or label is null teach nothing.
    """
    usable = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    if learn_from is not None:
        usable = usable.where(learn_from)
    chosen = (usable.select(F.col(id_column).alias("key"), F.col(label_column).alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(rows))

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    sample = (docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("body"))
              .join(F.broadcast(chosen), "key")
              .select("key", statistics("body").alias("x"), F.col("label").cast("double"))
              .toPandas().sort_values("key", kind="stable"))
    return fit_forest(np.array(sample["x"].tolist()), sample["label"].to_numpy())


def held_out(parts: int, part: int, id_column: str = "doc_id") -> Column:
    """Whether the checksum of the id's text leaves remainder ``part`` of ``parts``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document from trees that never saw a quarter of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    forest = train_on_labels(docs, read_table(spark, tables_dir, "labels"), ~held_out(4, 2))
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"),
                         score_column(F.col("text"), forest).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
              text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores as good, with all their columns."""
    forest = train_on_labels(docs, labels, learn_from, text_column=text_column)
    return docs.where(score_column(F.col(text_column), forest) >= GOOD)
