import numpy as np
from pyspark.sql import functions as F

from walletscope.llm import language, quality


def test_forest_learns_a_rule_and_scores_like_a_walk():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(3_000, 4))
    labels = ((rows[:, 1] > 0.3) ^ (rows[:, 2] > 0)).astype(float)
    forest = quality.fit_forest(rows, labels, trees=40)
    fresh = rng.normal(size=(500, 4))
    truth = (fresh[:, 1] > 0.3) ^ (fresh[:, 2] > 0)
    scores = forest.score(fresh)
    assert ((scores > 0.5) == truth).mean() > 0.95
    for row, score in zip(fresh[:20], scores):
        total = forest.base
        for f, t, leaf in zip(forest.feature, forest.threshold, forest.leaf):
            node = 0
            while node < len(f):
                node = 2 * node + 1 + int(row[f[node]] > t[node])
            total += leaf[node - len(f)]
        assert abs(1 / (1 + np.exp(-total)) - score) < 1e-9
    assert (quality.fit_forest(np.zeros((0, 4)), np.zeros(0)).score(fresh) > 0.99).all()
    assert np.isfinite(quality.fit_forest(np.zeros((9, 4)), np.ones(9)).score(fresh)).all()


def test_quality_of_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.quality_scores(spark, folder)
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = found.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert good.predicted.mean() > 0.97 and bad.predicted.mean() < 0.15
    assert rows.score.between(0, 1).all()


def test_languages_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = (language.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
            .where(F.length("text") >= 60).toPandas())
    assert (rows.lang == rows.lang_pred).mean() > 0.97
    assert rows.score.between(0, 1).all()


def test_odd_texts_and_tables(spark, data_root):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 !!", None), (4, "the thing and the other", "en"),
            (5, "der die das und nicht", "de"), (6, "x² ½ Ⅷ"[1:], "de"), (None, "the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    known = language.learn_dictionaries(docs)
    got = {r.doc_id: r.f for r in docs.select("doc_id", language.language_column(F.col("text"), known).alias("f")).collect()}
    assert [got[i].lang for i in (1, 2, 3, 6)] == ["und"] * 4
    assert (got[4].lang, got[5].lang) == ("en", "de")
    assert language.learn_dictionaries(docs.limit(0)) == {}
    labels = spark.createDataFrame([(4, 1), (5, None), (None, 0)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() <= len(rows)
    assert quality.keep_good(docs, labels.limit(0)).count() == len(rows)
    assert quality.keep_good(docs.limit(0), labels).count() == 0
    odd = str(data_root / "odd")
    assert quality.quality_scores(spark, odd).count() == 1000
    assert language.document_languages(spark, odd).count() == 1000
