import itertools
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from walletscope.llm import simhash as S
from walletscope.llm.components import connected_components


def plain_simhash(text):
    words = S.WORD.findall((text or "").translate(S.LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42)
              for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, edges):
    up = {n: n for n in nodes}

    def root(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        up[b] = a
    return {n: root(n) for n in nodes}


def test_fingerprint_matches_plain_computation():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "Éa b", "one two three four", "A b c\x0bd e F g"]
    texts += [" ".join(rng.choices(["ab", "Çé", "x", "word,", "𝄞"], k=rng.randint(1, 60)))
              for _ in range(40)]
    for t in texts:
        assert S.simhash(t) % 2 ** 64 == plain_simhash(t), t


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 240)]
    edges = [*chain, *star, (5, 5), (9, 8), (8, 9), (None, 3)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    want = roots({n for e in [*chain, *star, (8, 9)] for n in e}, [*chain, *star, (8, 9)])
    assert got == want
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_every_close_pair_is_found(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values):
        for _ in range(3):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    values = {S._signed(v) for v in values}
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    want = {tuple(sorted(p)) for p in itertools.combinations(values, 2)
            if ((p[0] ^ p[1]) % 2 ** 64).bit_count() <= 4}
    assert {(r.a, r.b) for r in S.near_fingerprints(frame, 4).collect()} == want


def test_plans_of_any_size_keep_the_pigeonhole_sum():
    sample = np.random.default_rng(1).integers(0, 2 ** 63, 500, dtype=np.uint64)
    for rows in (10, 10 ** 5, 10 ** 8, 10 ** 11):
        plan = S.pigeonhole_plan(sample, rows, 4)
        for _ in range(300):
            flipped = sum(1 << int(b) for b in np.random.default_rng(_).choice(64, 4, False))
            assert any((flipped & m).bit_count() <= t for m, t in plan)


def test_documents_group_and_one_of_each_stays(spark):
    base = "one two three four five six seven eight nine ten " * 20
    rows = [(4, base), (2, base), (9, base + "x"), (5, None), (6, ""), (7, "something else entirely here"),
            (7, "something else entirely here"), (None, base)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit("clash"))
    found = [(r.id, r.fp, r.component_id) for r in S.near_duplicates(docs).collect()]
    assert len(found) == len(rows)
    texts = dict(rows)
    prints = {i: plain_simhash(t) for i, t in texts.items() if i is not None}
    want = roots(prints, [(a, b) for a, b in itertools.combinations(prints, 2)
                          if (prints[a] ^ prints[b]).bit_count() <= 4])
    assert {i: c for i, _, c in found if i is not None} == want
    kept = S.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(
        [*set(want.values()), None], key=str)
    assert S.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(60))
    rows = [(1, text("a")), (7, text("a")), (7, text("b")), (8, text("c")), (8, text("d")), (8, text("d")), (9, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit("clash"))
    kept = S.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [rows[0], rows[2], rows[3], rows[4]]
