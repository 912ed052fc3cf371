import hashlib
import random

import numpy as np
import pytest

from walletscope.llm import winnowing as W


def test_kept_hashes_equal_a_plain_window_scan():
    rng = random.Random(1)
    for n in (1, 5, 15, 16, 17, 49, 50, 51, 400):
        text = "".join(rng.choices("ab é𝄞", k=n))
        hashes, positions = W.winnow(text)
        codes = np.array([ord(c) for c in text] + [0x110000] * (W.GRAM - n), dtype=np.uint32)
        grams = W.gram_hashes(codes) >> np.uint64(W.PLACE_BITS)
        want = set()
        width = min(W.WINDOW, len(grams))
        for i in range(len(grams) - width + 1):
            part = grams[i:i + width]
            want.add(i + max(j for j in range(width) if part[j] == part.min()))
        assert positions.tolist() == sorted(want)


def test_shared_passages_are_found_and_long_texts_segmented():
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    for _ in range(50):
        shared = letters(W.GRAM + W.WINDOW - 1)
        a, b = (W.winnow(letters(rng.randint(0, 90)) + shared + letters(rng.randint(0, 90))) for _ in "ab")
        assert set(a[0].tolist()) & set(b[0].tolist())
    long = letters(1_300_000)
    whole = W.winnow(long)[1]
    assert np.diff(whole).max() <= W.WINDOW and whole[-1] > 1_299_900


@pytest.mark.parametrize("block_bytes", [W.BLOCK_BYTES, 30])
def test_edits_follow_falling_ids(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(W, "BLOCK_BYTES", block_bytes)  # the small one makes more blocks than shuffle partitions
    rng = random.Random(4)
    texts = {i * 7: "".join(rng.choices("abc é", k=rng.randint(0, 60))) for i in range(90)}
    texts[3] = None
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.id: r for r in W.compare_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    assert set(rows) == set(texts)
    for key, after in zip(order, order[1:] + order[:1]):
        old, new = texts[key] or "", texts[after] or ""
        half = len(old) // 2
        edited = old[:len(old) - half] + new[:half]
        assert rows[key].n_chars == len(old)
        assert rows[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[key].edited_fingerprint == W.digest(W.winnow(edited))
        assert rows[key].near_next == W.likeness(W.winnow(old)[0], W.winnow(new)[0])
    assert W.compare_edits(docs.limit(0)).count() == 0
    same = spark.createDataFrame([(1, "x" * 80), (1, "x" * 80), (None, "y")], "doc_id long, text string")
    assert W.compare_edits(same).count() == 3


def test_marks_column(spark):
    docs = spark.createDataFrame([("a" * 60,), (None,)], "text string")
    rows = [r[0] for r in docs.select(W.winnow_column(docs.text)).collect()]
    assert [len(r) for r in rows] == [len(W.winnow("a" * 60)[0]), 0]
