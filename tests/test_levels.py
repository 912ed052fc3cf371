"""Level stretches against an exhaustive search, and planted shifts."""

import random
from fractions import Fraction

from helpers import duckdb_frame
from walletscope.plans.catalog import JOBS
from walletscope.plans.levels import FIRST_WEEK, WEEKS, level_stretches


def all_splits(size, shortest, first=0):
    if size == first:
        yield ()
    for end in range(first + shortest, size + 1):
        for rest in all_splits(size, shortest, end):
            yield (first, *rest)


def plain_stretches(values, shortest, penalty):
    noise = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:])), 2 * (len(values) - 1))

    def cost(starts):
        total = penalty * noise * len(starts)
        for a, b in zip(starts, [*starts[1:], len(values)]):
            mean = Fraction(sum(values[a:b]), b - a)
            total += sum((v - mean) ** 2 for v in values[a:b])
        return total

    return list(min(all_splits(len(values), shortest), key=lambda s: (cost(s), len(s), s)))


def test_short_series_equal_an_exhaustive_search():
    rng = random.Random(12)
    for _ in range(400):
        values = [rng.choice([0, 0, 5, 9]) + 10 * (i > rng.choice([4, 8])) for i in range(rng.randint(4, 13))]
        shortest, penalty = rng.choice([2, 4]), rng.choice([0, 1, 3])
        assert level_stretches(values, shortest, penalty) == plain_stretches(values, shortest, penalty)


def test_planted_shifts_are_found():
    rng = random.Random(13)
    values = [1_000 + 400 * (i >= 30) - 700 * (i >= 71) + rng.randint(-40, 40) for i in range(103)]
    assert level_stretches(values) == [0, 30, 71]
    assert level_stretches([7] * 103) == [0]


def test_categories_equal_their_weekly_sums(spark, sf_dir):
    weekly = duckdb_frame(f"""
        SELECT category, CAST(date_diff('day', DATE '{FIRST_WEEK}', CAST(transaction_time AS DATE)) // 7 AS INTEGER) AS week,
               CAST(coalesce(sum(charged_amount), 0) AS BIGINT) AS amount
        FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020)
        JOIN dim_scenario USING (scenario_id)
        WHERE status_id = 1 AND transaction_type = 'Payment' AND category IS NOT NULL
          AND transaction_time >= '2019-01-06' AND transaction_time < '2020-12-27' GROUP BY ALL""", sf_dir)
    found = {}
    for row in JOBS["spend_level_shifts"](spark, sf_dir).collect():
        found.setdefault(row.category, []).append(((row.first_week - FIRST_WEEK).days // 7, row.mean_amount))
    assert set(found) == set(weekly["category"])
    for category, own in weekly.groupby("category"):
        values = [0] * WEEKS
        for week, amount in zip(own["week"], own["amount"]):
            values[week] = int(amount)
        starts = level_stretches(values)
        assert sorted(found[category]) == [(a, sum(values[a:b]) / (b - a)) for a, b in zip(starts, [*starts[1:], WEEKS])]
