"""When the weekly payment amount of a category moved to a lasting new level."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscope.functions.calendar import before_date
from walletscope.plans.rows import fact_rows, is_payment, with_scenario
from walletscope.sources.tables import WalletTables, wallet_query

FIRST_WEEK, WEEKS = dt.date(2019, 1, 6), 103
SHORTEST, PENALTY = 4, 15


def level_stretches(values: list[int], shortest: int = SHORTEST, penalty: int = PENALTY) -> list[int]:
    """Starts of the stretches of level values that cost the least.

    A stretch costs the squared differences from its mean, plus ``penalty`` times the variance of
    the noise, which the changes from value to value tell (half their mean square). Costs are
    compared exactly; equal ones go by number of stretches, then by earliest starts. Every end of
    the series keeps its best split, so the work grows with the square of its length.
    """
    noise = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:])), 2 * max(len(values) - 1, 1))
    sums, squares = [0], [0]
    for value in values:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)
    best: dict[int, tuple] = {0: (Fraction(0), 0, ())}
    for end in range(shortest, len(values) + 1):
        splits = []
        for start in range(end - shortest + 1):
            if start in best:
                cost, count, starts = best[start]
                own = squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)
                splits.append((cost + own + penalty * noise, count + 1, (*starts, start)))
        best[end] = min(splits)
    return list(best[len(values)][2])


def weekly_amounts(tables: WalletTables) -> DataFrame:
    """(category, week, amount) of successful payments; weeks are numbered from ``FIRST_WEEK``."""
    within = ~before_date("transaction_time", FIRST_WEEK) & before_date("transaction_time", FIRST_WEEK + dt.timedelta(7 * WEEKS))
    rows = with_scenario(tables, fact_rows(tables, scenario=is_payment(), where=within), ["category"])
    week = F.floor(F.datediff(F.to_date("transaction_time"), F.lit(FIRST_WEEK)) / 7).cast("int")
    return rows.where("category is not null").groupBy("category", week.alias("week")).agg(
        F.coalesce(F.sum("charged_amount"), F.lit(0)).alias("amount"))


@wallet_query
def spend_level_shifts(tables: WalletTables) -> DataFrame:
    """Per category, the stretches of weeks with a level payment amount, and the change between them."""
    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        values = [0] * WEEKS
        for week, amount in zip(rows["week"], rows["amount"]):
            values[week] = int(amount)
        starts = level_stretches(values)
        ends = [*starts[1:], WEEKS]
        means = [sum(values[a:b]) / (b - a) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "category": rows["category"].iloc[0], "first_week": [FIRST_WEEK + dt.timedelta(7 * a) for a in starts],
            "last_week": [FIRST_WEEK + dt.timedelta(7 * (b - 1)) for b in ends], "mean_amount": means,
            "change": [None, *(b - a for a, b in zip(means, means[1:]))]})

    # A category has 103 rows here, however many payments it has.
    return weekly_amounts(tables).groupBy("category").applyInPandas(
        stretches, "category string, first_week date, last_week date, mean_amount double, change double")


LEVELS = {"spend_level_shifts": spend_level_shifts}
