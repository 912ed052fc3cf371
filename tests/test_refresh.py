"""Stored monthly figures: only changed months are written, and a load counts once."""

import datetime as dt

from pyspark.sql import functions as F

from walletscope.functions.calendar import in_months
from walletscope.plans.quality import upsert_by_key
from walletscope.plans.refresh import GROUP, MonthlyFigures, monthly_figures
from walletscope.sources.tables import FACT_COLUMNS, load_wallet_tables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_small_load_writes_only_its_months_and_counts_once(spark, sf_dir, tmp_path):
    tables = load_wallet_tables(spark, sf_dir)
    before = tables.fact_2019.select(*FACT_COLUMNS).distinct()
    figures = MonthlyFigures(tables, str(tmp_path / "figures"))
    figures.start(before)
    first = figures.table().collect()
    # Made up for the test: some March payments fail after all, and one of them moves to May.
    ok = before.where("status_id = 1")
    march = ok.where("transaction_time between '2019-03-05' and '2019-03-06'")
    assert march.count() > 1
    moved = march.orderBy("transaction_id").limit(1).withColumn("transaction_time", F.lit(dt.datetime(2019, 5, 2)).cast("timestamp_ntz"))
    same = ok.where("transaction_time between '2019-08-01' and '2019-08-02'")
    load = (march.join(moved.select("transaction_id"), "transaction_id", "left_anti").withColumn("status_id", F.lit(3).cast("long"))
            .unionByName(moved).unionByName(same)).select(*FACT_COLUMNS).checkpoint()
    assert figures.apply(before, load, 1) == [dt.date(2019, 3, 1), dt.date(2019, 5, 1)]
    after = rows_of(figures.table())
    assert figures.apply(before, load, 1) == [] and rows_of(figures.table()) == after
    merged = upsert_by_key(before, load, "transaction_id")
    assert figures.apply(merged, load, 2) == [] and rows_of(figures.table()) == after
    fresh = rows_of(monthly_figures(tables, merged))
    columns = [*GROUP, "num_trans", "num_customers", "total_amount"]
    assert rows_of(figures.table().where("num_trans > 0").select(*columns)) == fresh
    reported = figures.table().where("reported_trans > 0").select(*GROUP, "reported_trans", "reported_amount")
    assert rows_of(reported) == sorted(((*r[:4], r[5]) for r in first), key=repr)


def test_months_as_ranges(spark):
    days = [dt.datetime(2018, 11, 30) + dt.timedelta(hours=12 * i) for i in range(900)]
    months = [dt.date(2019, 12, 1), dt.date(2019, 2, 1), dt.date(2020, 1, 1)]
    rows = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz").where(in_months("t", months)).collect()
    assert [r.t for r in rows] == [d for d in days if d.date().replace(day=1) in months]


def test_a_load_is_compared_in_one_shuffle_of_the_rows(spark, sf_dir, capsys):
    from walletscope.plans.refresh import compared_figures

    tables = load_wallet_tables(spark, sf_dir)
    compared_figures(tables, tables.fact_2019, tables.fact_2020).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(transaction_id") == 1 and "Join LeftAnti" not in plan
