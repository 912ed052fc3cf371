import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, data_root, folder):
    tables = str(data_root / folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    done = corpus_pipeline.run(spark, tables)
    assert done.columns == [*columns, "token_ids"]
    kept = done.count()
    assert 0.6 * before < kept < before
    assert done.select("doc_id").distinct().count() == kept


def test_empty_tables(spark, data_root):
    tables = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
    assert docs.count() == 0
