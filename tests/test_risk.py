"""The table by customer is read without a shuffle, and busy customers get the same features by day."""

from walletscope.plans.risk import BUCKET_BYTES, customer_transactions, features_by_customer, history_features
from walletscope.sources.tables import load_wallet_tables


def test_customers_are_read_without_a_shuffle(spark, sf_dir, capsys):
    rows = customer_transactions(load_wallet_tables(spark, sf_dir))
    features_by_customer(rows).explain()
    rows.groupBy("customer_id").count().explain()
    plans = capsys.readouterr().out
    assert "Window" in plans and "Exchange" not in plans


def test_busy_customers_dealt_out_by_day(spark, sf_dir):
    rows = customer_transactions(load_wallet_tables(spark, sf_dir))
    whole, dealt = features_by_customer(rows).checkpoint(), history_features(rows, many_rows=30).checkpoint()
    assert whole.count() == dealt.count() == rows.count()
    assert whole.exceptAll(dealt).isEmpty() and dealt.exceptAll(whole).isEmpty()


def test_rows_of_a_bucket_fit_one_task(spark, sf_dir):
    facts = load_wallet_tables(spark, sf_dir).fact_2019
    size = spark.read.format("binaryFile").load(facts.inputFiles()).agg({"length": "sum"}).first()[0]
    assert BUCKET_BYTES / (size / facts.count()) < 2_000_000
