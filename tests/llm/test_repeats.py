import random
from collections import Counter

from walletscope.llm import repeats as R


def plain(texts, length):
    """Removed bytes of every text by counting all windows."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[s:s + length] for d in data for s in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for s in range(len(d) - length + 1):
            if counts[d[s:s + length]] > 1:
                gone[s:s + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def test_removal_equals_a_count_of_all_windows(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [word(n) for n in (130, 380, 401, 420, 700, 1500)]
    texts = [None, "", word(399), "x" * 399, "y" * 400, "z" * 401, "ab" * 600, word(900)]
    for _ in range(40):
        texts.append("".join(word(rng.randint(0, 300)) + rng.choice(passages)[rng.randint(0, 40):]
                             for _ in range(rng.randint(1, 3))))
    texts += texts[-3:] + [texts[-1][:700] + "!" + texts[-1][700:]]
    rows = list(enumerate(texts)) + [(7, texts[7])] + [(None, texts[9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(((r.id, r.n_bytes, r.n_runs, bytes(r.rest)) for r in R.remove_repeats(docs).collect()), key=str)
    want = sorted(((i, *p) for (i, _), p in zip(rows, plain([t for _, t in rows], 400))), key=str)
    assert got == want
    assert R.remove_repeats(docs.limit(0)).count() == 0


def test_passages_of_very_long_texts_are_found_at_every_place(spark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    passage, parts = word(1000), [word(R.STEP - 500) + "1", "2" + word(R.STEP - 1200) + "3", "4" + word(300)]
    docs = spark.createDataFrame([(1, passage.join(parts)), (2, "A" + passage + "Z")], "doc_id long, text string")
    got = {r.id: (r.n_runs, bytes(r.rest).decode()) for r in R.remove_repeats(docs).collect()}
    assert got == {1: (2, "".join(parts)), 2: (1, "AZ")}


def test_planted_passages_go_and_shorter_ones_stay(spark, sf_dir):
    rng = random.Random(9)
    word = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    long, short = [word(rng.randint(400, 900)) for _ in range(10)], [word(rng.randint(350, 397)) for _ in range(10)]
    # Made up: each passage stands in three texts of its own, between characters that differ.
    planted = [(-1 - i, f"{word(500)}{i % 3}{p}{i % 3}{word(500)}") for i, p in enumerate([p for p in long + short for _ in range(3)])]
    found = R.remove_repeats(docs.unionByName(spark.createDataFrame(planted, docs.schema)))
    gone = {r.id: r.n_bytes - len(r.rest) for r in found.where("id < 0").collect()}
    assert [gone[i] for i, _ in planted] == [len(p) for p in long for _ in range(3)] + [0] * 30


def test_every_two_strings_share_a_sample():
    assert {(a - b) % R.PERIOD for a in R.COVER for b in R.COVER} == set(range(R.PERIOD))
