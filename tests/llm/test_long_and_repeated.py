"""Very long texts and repeated rows in operators that judge each text as a whole, and languages found by hand."""

import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from walletscope.llm import contamination, language, quality, simhash
from walletscope.llm.common import read_table


def test_a_long_text_is_judged_whole_and_repeats_alike(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").where("length(text) > 300").select("doc_id", "text")
    items = [tuple(r) for r in read_table(spark, sf_dir, "benchmark").select("item_id", "text").limit(20).collect()]
    short = docs.limit(1).first().text
    long = f"{short} " * (3_000_000 // len(short)) + items[3][1]  # the item stands at the very end
    rows = [(1, long), (2, short), (2, short), (3, long), (1, long)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = contamination.with_matches(frame, spark.createDataFrame(items, "item_id long, text string"), "found")
    assert sorted((r.doc_id, [m.item_id for m in r.found]) for r in found.collect()) == [
        (1, [items[3][0]])] * 2 + [(2, [])] * 2 + [(3, [items[3][0]])]
    prints = {(r.id, r.fp, r.component_id) for r in simhash.near_duplicates(frame).collect()}
    assert len(prints) == 3 and {i: c for i, _, c in prints}[3] == 1
    forest = quality.train_on_labels(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    scores = frame.select("doc_id", quality.score_column(F.col("text"), forest).alias("score")).distinct()
    assert scores.count() == 3 and scores.where("score between 0 and 1").count() == 3


def test_languages_equal_the_smallest_plain_encoding(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    known = language.learn_dictionaries(docs)
    column = language.language_column(F.col("text"), known).alias("found")
    for row in docs.where("length(text) < 4000").limit(60).select("text", column).collect():
        words = language.plain_words(row.text)
        sizes = {name: len(zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress(words)) for name, content in known.items()}
        if words and len(words) <= language.BLOCK_BYTES:
            assert sizes[row.found.lang] == min(sizes.values())


def test_every_stage_takes_null_and_repeated_rows(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").limit(60)
    odd = docs.limit(5).withColumn("doc_id", F.lit(None).cast("long"))
    odd = odd.unionByName(docs.limit(2).withColumn("text", F.lit(None).cast("string"))).unionByName(docs.limit(7))
    for _, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs.unionByName(odd), sf_dir)
        assert done.columns[:len(docs.columns)] == docs.columns
        assert done.count() <= 74
