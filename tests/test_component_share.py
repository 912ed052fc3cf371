from walletscope.operators.timeseries import component_share


def test_shares_of_a_total_and_of_nothing(spark):
    counts = spark.createDataFrame([(1, 3, 1), (2, 0, 0), (3, None, 2)], "month int, paid long, failed long")
    got = component_share(counts, {"paid": "paid_share", "failed": "failed_share"}, "rows").orderBy("month").collect()
    assert [(r.rows, r.paid_share, r.failed_share) for r in got] == [
        (4, 0.75, 0.25), (0, None, None), (None, None, None)]
