"""Prepare a training corpus: filter, de-duplicate, decontaminate, pseudonymise and tokenise documents.

A null text is treated as an empty one. Rows without an id are judged by their text like others, except that
de-duplication keeps them all, as they can't be told apart. Of repeated rows, de-duplication keeps one.
Empty tables give empty results.

Each stage takes all documents that the stage before it kept. ``run`` writes the result of every
stage to the shared working folder and reads it back, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscope.llm.bpe import read_model, tokenize
from walletscope.llm.common import read_table, written
from walletscope.llm.contamination import drop_contaminated
from walletscope.llm.pseudonyms import pseudonymize, session_key
from walletscope.llm.quality import keep_good
from walletscope.llm.simhash import keep_one_of_each


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold; labels without id or value teach nothing."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id, and all rows without an id."""
    return keep_one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts contain none."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pseudonymized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format, under the session's key or a random one."""
    return pseudonymize(docs, session_key(spark),
                        length_column="n_chars" if "n_chars" in docs.columns else None)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text; null and empty texts have none."""
    return tokenize(docs, read_model())


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontaminated),
    ("personal data", pseudonymized),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
