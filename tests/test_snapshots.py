"""Month-end segments equal scores computed for each date alone, and ranks those of Spark's own window."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from walletscope.operators.ranking import percent_rank_within
from walletscope.plans.catalog import JOBS
from walletscope.plans.reports import rfm_table, score_rfm, segment_summary
from walletscope.sources.tables import load_wallet_tables


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_within_groups_equal_a_window(spark, descending):
    rng = random.Random(11)
    rows = [(g, rng.choice([None, 1, 1, 2, *range(-500, 500)])) for g in "aaaab" for _ in range(300)] + [("c", 5), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    order = F.desc_nulls_last("v") if descending else F.asc_nulls_first("v")
    plain = df.withColumn("r", F.percent_rank().over(Window.partitionBy("g").orderBy(order)))
    assert rows_of(percent_rank_within(df, ["g"], "v", "r", descending)) == rows_of(plain)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshots_equal_scores_of_single_dates(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    tables = load_wallet_tables(spark, tables_dir)
    found = JOBS["rfm_segment_monthly_snapshot"](spark, tables_dir).checkpoint()
    for end in (dt.date(2019, 1, 31), dt.date(2019, 9, 30), dt.date(2020, 2, 29)):
        alone = segment_summary(score_rfm(rfm_table(tables, as_of=end, before=end + dt.timedelta(days=1))))
        assert rows_of(found.where(F.col("snapshot_date") == end).drop("snapshot_date")) == rows_of(alone)
    last = found.where("snapshot_date = '2020-12-31'").drop("snapshot_date")
    assert rows_of(last) == rows_of(JOBS["rfm_segment_summary"](spark, tables_dir))
    totals = {r.snapshot_date: r.total_users for r in found.collect()}
    assert [totals[d] for d in sorted(totals)] == sorted(totals.values()) and len(totals) == 24
