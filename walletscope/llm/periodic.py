"""Periodic runs: stretches of a text in which the same few words follow each other again and again.

Every run holds, for one of the two orders of the alphabet, its period as a Lyndon word, and there the longest
Lyndon word is exactly one period long. So the runs of a word sequence are found in three steps:

1. The first phase of Baier's suffix sorter groups the suffixes by their longest Lyndon prefix. It runs once for
   the words in their order and once in the opposite order; the group of a place gives the length there.
2. A Lyndon word that the words after it repeat is the root of a run.
3. A root is extended to both sides as far as words one period apart agree (the longest common extension).

Only runs of ``EXPONENT`` periods are looked for, so every three neighbouring words of a run occur three times in
the text at least. Stretches without such words hold no run and are skipped before the first step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Periods and words that a run has at least.
EXPONENT, LENGTH = 4, 6
RUNS = "array<struct<start: long, length: long, period: long>>"
#: Odd factor of the digests that rule out roots which nothing repeats.
FACTOR = 0x9E3779B97F4A7C15


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    Groups of suffixes are settled from the highest down. Each settled group lengthens the suffixes just before
    its members by its own word, once for each member, and moves them into new groups above their old ones.
    """
    size = len(letters)
    order = np.argsort(letters, kind="stable")
    heads = np.flatnonzero(np.diff(letters[order], prepend=letters[order[0]] - 1)) if size else []
    members = [part.tolist() for part in np.split(order, heads[1:])] if size else []
    group = np.zeros(size, dtype=np.int64)
    group[order] = np.repeat(np.arange(len(members)), [len(m) for m in members])
    group, words = group.tolist(), [1] * len(members)
    below, above = [i - 1 for i in range(len(members))], [i + 1 for i in range(len(members))]
    left, settled, now = [-1] * size, bytearray(size), len(members) - 1
    while now >= 0:
        own = [i for i in members[now] if group[i] == now]
        for i in own:
            settled[i] = 1
        before = []
        for i in own:
            near = i - 1
            while near >= 0 and settled[near]:
                near = left[near]
            at = i - 1
            while at > near:  # later searches jump over what this one has passed
                left[at], at = near, left[at]
            left[i] = near
            if near >= 0:
                before.append(near)
        moved: dict[tuple[int, int], list[int]] = {}
        for near, times in Counter(before).items():
            moved.setdefault((times, group[near]), []).append(near)
        for times, old in sorted(moved, reverse=True):
            new, high = len(members), above[old]
            members.append(moved[times, old])
            words.append(words[old] + times * words[now])
            below.append(old)
            above.append(high)
            above[old] = new
            below[high] = new
            for i in members[new]:
                group[i] = new
        now = below[now]
    return np.array([words[g] for g in group], dtype=np.int64)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first items of two arrays agree."""
    size, at, step = min(len(a), len(b)), 0, 16
    while at < size:
        differ = a[at:min(at + step, size)] != b[at:min(at + step, size)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + len(differ), step * 2
    return size


def _stretches(letters: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, end) of the stretches whose neighbouring three words all occur three times or more."""
    if len(letters) < LENGTH:
        return
    threes = (letters[:-2] * np.int64(FACTOR >> 1 | 1) + letters[1:-1]) * np.int64(FACTOR >> 2 | 1) + letters[2:]
    _, which, times = np.unique(threes, return_inverse=True, return_counts=True)
    often = np.concatenate([[False], times[which] >= 3, [False]])
    for first, end in np.flatnonzero(often[1:] != often[:-1]).reshape(-1, 2).tolist():
        if end + 2 - first >= LENGTH:
            yield first, end + 2


def _runs(letters: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of the runs of a stretch, in no order; some may come twice."""
    size, factor = len(letters), np.uint64(FACTOR)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, factor, dtype=np.uint64)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * factor * powers[:-1])])
    for turned in (letters, -letters):
        period = lyndon_lengths(turned)
        place = np.flatnonzero(np.arange(size) + (EXPONENT - 1) * period <= size)
        period = period[place]
        ends = place + (EXPONENT - 2) * period
        again = (sums[ends] - sums[place]) * powers[period] == sums[ends + period] - sums[place + period]
        done: dict[int, int] = {}
        for i, p in zip(place[again].tolist(), period[again].tolist()):
            if i + p <= done.get(p, 0):
                continue
            right = _agreeing(letters[i:], letters[i + p:])
            left = _agreeing(letters[:i][::-1], letters[:i + p][::-1])
            done[p] = i + p + right
            if left + p + right >= max(LENGTH, EXPONENT * p):
                yield i - left, left + p + right, p


def runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a word sequence, by start and period."""
    first: dict = {}
    letters = np.fromiter(map(first.setdefault, words, count()), dtype=np.int64, count=len(words))
    return sorted({(start + at, length, period) for at, end in _stretches(letters)
                   for start, length, period in _runs(letters[at:end])})


def collapse(words: list, found: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: of each run, its first period stays."""
    if not found:
        return words
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in found:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def periodic_runs(text: Column) -> Column:
    """Struct of ``runs`` (start, length and period in words, by start) and the ``collapsed`` text.

    Words are what ASCII white space separates, numbered from 0. A run is as long as words one period apart
    agree, has its smallest period, and counts from ``EXPONENT`` periods and ``LENGTH`` words on. ``collapsed``
    holds the words that no run repeats, joined by single spaces. A null or empty text has no runs and no words.
    """
    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        ends, values, rest = [0], [], []
        for text in texts:
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            own = runs(words)
            values += own
            ends.append(len(values))
            rest.append(b" ".join(collapse(words, own)))
        columns = np.array(values, dtype=np.int64).reshape(-1, 3).T
        items = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items), pa.array(rest, pa.binary()).cast(pa.string())],
            names=["runs", "collapsed"])

    return found(text)


def find_periodic(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, runs, collapsed) for every row; see ``periodic_runs``.

    Every row is judged alone: null and repeated ids stay as they are, an empty table gives an empty result.
    """
    return (docs.select(F.col(id_column).alias("id"), periodic_runs(F.col(text_column)).alias("found"))
            .select("id", "found.*"))


def run_report(found: DataFrame) -> DataFrame:
    """One line per row of ``find_periodic``: number of runs, the one with the most periods, and digests.

    Equal numbers of periods (compared exactly) go by start, then period.
    """
    more = "a.length * b.period - b.length * a.period"
    best = F.expr(f"array_sort(runs, (a, b) -> int(-sign(if({more} != 0, {more}, "
                  "if(a.start != b.start, b.start - a.start, b.period - a.period)))))[0]")
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    return found.select("id", F.size("runs").cast("long").alias("n_runs"),
                        F.when(F.size("runs") > 0, best).alias("best"), lines.alias("lines"), "collapsed").select(
        "id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
