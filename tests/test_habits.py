"""Days, months and categories of a customer are counted by marks, not by a row for each distinct value."""

import datetime as dt

from pyspark.sql import functions as F

from walletscope.plans.models import _habits, _year_features


def test_marks_count_distinct_days_months_and_categories(spark, capsys):
    # Made-up payments: every third day of two years, twice each, in changing categories.
    days = [dt.datetime(2019, 1, 1, 23) + dt.timedelta(days=3 * (i // 2)) for i in range(488)]
    rows = spark.createDataFrame([(i % 5, "abc"[i % 3] if i % 7 else None, 10, d) for i, d in enumerate(days)],
                                 "customer_id long, category string, charged_amount long, transaction_time timestamp_ntz")
    found = _habits(rows).groupBy("customer_id").agg(*_year_features(2020, ""))
    found.explain()
    assert "Expand" not in capsys.readouterr().out
    plain = rows.where("year(transaction_time) = 2020").groupBy("customer_id").agg(
        F.datediff(F.lit(dt.date(2020, 12, 31)), F.max("transaction_time")), F.count_distinct(F.to_date("transaction_time")),
        F.count("*"), F.sum("charged_amount"), F.count_distinct("category"), F.count_distinct(F.month("transaction_time")))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect()))
