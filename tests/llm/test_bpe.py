import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from walletscope.llm import bpe


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def table():
    return bpe.PieceTable(bpe.read_model())


ODD = ["", " ", "  ", "   a", "a   ", " " * 37, "a" + " " * 33 + "b", "\n\n  \t x", "\x00", "▁", "▁a▁ b",
       "é𝄞梦 𝄞𝄞", "</s> <0x41> <unk>", "ééé́", "x" * 500, "= \r\n =", " \n  \n", "²." * 5, "��"]


def test_ids_and_text_equal_the_library(table, library):
    rng = random.Random(2)
    stock = ["the", "tion", "ing", " ", "  ", ",", ".", "Ø", "ß", "ñ", "\n", "1", "99", "▁", "𝄞", "zz", "qu", "A"]
    texts = ODD + ["".join(rng.choices(stock, k=rng.randint(1, 40))) for _ in range(3_000)]
    for text in texts:
        ids = list(table.encode(text))
        assert ids == library.encode(text), repr(text)
        assert table.decode(ids) == library.decode(ids), repr(text)


def test_a_full_memory_keeps_the_words_met_lately(library, monkeypatch):
    table = bpe.PieceTable(bpe.read_model())
    monkeypatch.setattr(bpe.PieceTable, "MOST_WORDS", 50)
    encoded, plain = [], table._new
    monkeypatch.setattr(table, "_new", lambda word: encoded.append(word) or plain(word), raising=False)
    for i in range(500):
        text = f"often one{i} often two{i}"
        assert list(table.encode(text)) == library.encode(text)
        assert len(table) + len(table.older) <= 100
    assert encoded.count("▁often") == 1


def test_the_report_encodes_each_text_once(spark, sf_dir, capsys):
    bpe.token_digests(spark, sf_dir).explain()
    assert capsys.readouterr().out.count("coded(") == 1


def test_very_long_and_repeated_texts(spark, library):
    texts = ["word " * 200_000, "x" * 100_000, "a b", "a b"]
    docs = spark.createDataFrame([(7, text) for text in texts], "doc_id long, text string")
    rows = bpe.tokenize(docs, bpe.read_model()).collect()
    assert sorted(r.token_ids for r in rows) == sorted(map(library.encode, texts))


def test_documents_equal_the_library(spark, library, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").limit(300)
    model = bpe.read_model()
    coded = bpe.tokenize(docs, model).withColumn("back", bpe.decode_column(F.col("token_ids"), model))
    for row in coded.collect():
        assert row.token_ids == library.encode(row.text)
        assert row.back == library.decode(row.token_ids)


def test_null_empty_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (None, "a b", "z")],
                                 "doc_id long, text string, token_ids string")
    rows = bpe.tokenize(docs, bpe.read_model()).collect()
    assert [len(r.token_ids) for r in rows] == [0, 0, 2]
    assert bpe.tokenize(docs.limit(0), bpe.read_model()).count() == 0
