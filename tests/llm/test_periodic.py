import random
from fractions import Fraction

import numpy as np

from walletscope.llm.periodic import collapse, find_periodic, lyndon_lengths, run_report, runs


def plain_runs(words):
    """Every run, found by trying each period at each place."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, part = end + period - start, words[start:end + period]
            smaller = any(part[q:] == part[:-q] for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def made_up_words(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 5]))) for _ in range(rng.randint(0, 40))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randint(1, 6)
        words[start:] = (words[start:start + period] * len(words))[:len(words) - start]
    return words


def test_lyndon_lengths_reach_the_next_smaller_suffix():
    rng = random.Random(3)
    for _ in range(500):
        letters = [rng.randrange(3) for _ in range(rng.randint(0, 25))]
        plain = [next((j for j in range(i + 1, len(letters)) if letters[j:] < letters[i:]), len(letters)) - i
                 for i in range(len(letters))]
        assert lyndon_lengths(np.array(letters, dtype=np.int64)).tolist() == plain


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(4)
    for _ in range(3_000):
        words = made_up_words(rng)
        assert runs(words) == plain_runs(words), words


def test_a_run_over_a_very_long_text():
    words = [f"w{i}" for i in range(1_000)] + ["a", "b", "c"] * 60_000 + ["end"]
    assert runs(words) == [(1_000, 180_000, 3)]
    assert collapse(words, runs(words)) == words[:1_003] + ["end"]


def test_report_of_null_empty_tied_and_repeated_rows(spark):
    texts = [None, "", " \n ", "x " * 6 + "- " + "y\t" * 6, "a b " * 5, "a b " * 5, "no run here"]
    docs = spark.createDataFrame([(i if i else None, t, "kept out") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string")
    rows = {r.id: r for r in run_report(find_periodic(docs)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i or None].n_runs for i in range(7)] == [0, 0, 0, 2, 1, 1, 0]
    assert rows[3][2:6] == (0, 6, 1, 6_000) and rows[4][2:6] == (0, 10, 2, 5_000)
    assert rows[1][2:6] == (None,) * 4 and rows[1].runs_sha256 == rows[6].runs_sha256
    assert find_periodic(docs.limit(0)).count() == 0


def test_the_run_with_most_periods_is_chosen_exactly(spark):
    rng = random.Random(5)
    texts = [" ".join(made_up_words(rng) + ["."] + made_up_words(rng)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in run_report(find_periodic(docs)).collect():
        found = plain_runs(texts[row.id].split())
        best = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert row[1:5] == (len(found), *best)
