import hashlib
import random

from pyspark.sql import functions as F

from walletscope.llm import exact

SCHEMA = "doc_id long, text string, digest string, keep string"


def plain_groups(rows):
    """(id, keep_id, copies, kept) of every row, by comparing the texts."""
    by_text = {}
    for doc_id, text, *_ in rows:
        by_text.setdefault(text or "", []).append(doc_id)
    found = []
    for ids in by_text.values():
        ids = sorted(ids, key=lambda i: (i is not None, i or 0))
        found += [(i, ids[-1], len(ids), at == len(ids) - 1) for at, i in enumerate(ids)]
    return sorted(found, key=repr)


def made_up_rows(rng, size, first=0):
    texts = ["", None, "a", "a ", "A", "ä", "x" * 300_000] + [str(i) for i in range(40)]
    return [(rng.choice([first + i, 3, None]), rng.choice(texts), "kept out", None) for i in range(size)]


def judged(spark, folder, state):
    docs = spark.read.schema(SCHEMA).parquet(folder)
    seen = exact.seen_texts(spark.readStream.schema(SCHEMA).parquet(folder), state)
    return sorted((tuple(r) for r in exact.exact_groups(docs, seen).drop("digest").collect()), key=repr)


def test_groups_over_several_loads_and_with_clashing_digests(spark, tmp_path, monkeypatch):
    rng, rows = random.Random(9), []
    for digest in (exact.text_digest, lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 1))):
        monkeypatch.setattr(exact, "text_digest", digest)
        folder, state, rows = tmp_path / f"docs-{len(rows)}", str(tmp_path / f"state-{len(rows)}"), []
        for load in range(2):
            new = made_up_rows(rng, 70, 100 * load)
            spark.createDataFrame(new, SCHEMA).write.mode("append").parquet(str(folder))
            rows += new
            assert judged(spark, str(folder), state) == plain_groups(rows)


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "docs"))
    assert judged(spark, str(tmp_path / "docs"), str(tmp_path / "state")) == []


def test_documents_equal_a_comparison_of_texts(spark, sf_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()}
    found = exact.exact_copies(spark, sf_dir).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found), key=repr) == plain_groups(docs.items())
    assert all(r.text_sha256 == hashlib.sha256((docs[r.doc_id] or "").encode()).hexdigest() for r in found)
