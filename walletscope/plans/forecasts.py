"""Trend forecasts and long-run category shares derived from the transaction history.

* ``monthly_spend_forecast`` fits an ordinary least-squares line to each
  transaction type's monthly amount and extends it three months. The fit needs
  only two sums per type (amount, and month number x amount), so it is one
  aggregation pass with map-side combining; months without rows count as zero
  without being materialised.
* ``category_steady_state`` turns customers' category-to-category transition
  counts into a damped Markov chain and iterates it to its stationary shares.
  The counts are computed on Spark; the chain has one state per category label
  (a checked, small number), so the iteration itself runs on that small matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletscope.functions.calendar import in_years, month_index
from walletscope.plans.customers import payment_transitions
from walletscope.plans.rows import fact_rows, with_scenario
from walletscope.sources.tables import WalletTables, wallet_query

FIT_FIRST_YEAR, FIT_LAST_YEAR = 2019, 2020
FORECAST_YEAR, FORECAST_MONTHS = 2021, (1, 2, 3)
DAMPING = 0.85


def linear_trend_forecast(df: DataFrame, by: str, period: str, value: str, periods: int,
                          horizon: list[int]) -> DataFrame:
    """OLS line through (t, y_t), t = 1..``periods``, with y_t the sum of ``value`` in period t.

    Periods without rows are y_t = 0. Returns one row per group and horizon step:
    ``by``, ``t``, ``forecast`` = a + b t and ``slope`` = b. Uses
    b = (sum t y - mean(t) sum y) / sum (t - mean(t))^2, which needs only sum y and
    sum t y per group.
    """
    t_mean = (periods + 1) / 2.0
    stt = sum((t - t_mean) ** 2 for t in range(1, periods + 1))
    v = F.coalesce(F.col(value), F.lit(0)).cast("double")
    sums = df.groupBy(by).agg(F.sum(v).alias("_sy"), F.sum(F.col(period) * v).alias("_sty"))
    slope = (F.col("_sty") - F.lit(t_mean) * F.col("_sy")) / F.lit(stt)
    intercept = F.col("_sy") / F.lit(float(periods)) - F.col("slope") * F.lit(t_mean)
    steps = F.explode(F.array(*[F.lit(t) for t in horizon])).alias("t")
    return (sums.withColumn("slope", slope)
            .withColumn("_a", intercept)
            .select(by, steps, "slope", "_a")
            .select(by, "t", (F.col("_a") + F.col("slope") * F.col("t")).alias("forecast"),
                    "slope"))


@wallet_query
def monthly_spend_forecast(tables: WalletTables) -> DataFrame:
    """January-March 2021 charged amount per transaction type from the 2019-2020 linear trend."""
    rows = fact_rows(tables, time_years=(FIT_FIRST_YEAR, FIT_LAST_YEAR))
    rows = with_scenario(tables, rows, ["transaction_type"])
    first = FIT_FIRST_YEAR * 12
    rows = rows.withColumn("_t", month_index("transaction_time") - F.lit(first - 1))
    periods = (FIT_LAST_YEAR - FIT_FIRST_YEAR + 1) * 12
    horizon = [periods + m for m in FORECAST_MONTHS]
    fc = linear_trend_forecast(rows, "transaction_type", "_t", "charged_amount", periods, horizon)
    return fc.select("transaction_type", F.lit(FORECAST_YEAR).alias("year"),
                     (F.col("t") - F.lit(periods)).cast("int").alias("month"),
                     "forecast", "slope")


def stationary_shares(counts: list[tuple], damping: float = DAMPING) -> list[tuple]:
    """(state, share) of the damped chain given (from, to, count) transition counts.

    States are those appearing as from or to; a state without outgoing counts
    moves uniformly. Power iteration from the uniform distribution until the
    change no longer falls, which is when only rounding is left.
    """
    states = sorted({c[0] for c in counts} | {c[1] for c in counts},
                    key=lambda s: (s is not None, s))
    if not states:
        return []
    pos = {s: i for i, s in enumerate(states)}
    size = len(states)
    matrix = np.zeros((size, size))
    for a, b, c in counts:
        matrix[pos[a], pos[b]] += c
    out = matrix.sum(axis=1, keepdims=True)
    p = np.where(out > 0, matrix / np.where(out > 0, out, 1), 1.0 / size)
    share = np.full(size, 1.0 / size)
    change = np.inf
    while True:
        nxt = (1 - damping) / size + damping * (share @ p)
        nxt /= nxt.sum()
        last, change, share = change, np.abs(nxt - share).sum(), nxt
        if change == 0 or change >= last:
            break
    return [(s, float(share[pos[s]])) for s in states]


STEADY_STATE_SCHEMA = T.StructType([T.StructField("category", T.StringType()),
                                    T.StructField("share", T.DoubleType()),
                                    T.StructField("share_rank", T.IntegerType())])


@wallet_query
def category_steady_state(tables: WalletTables) -> DataFrame:
    """Long-run payment share per category implied by customers' category transitions."""
    transitions = (payment_transitions(tables)
                   .groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("n")))
    # One row per pair of category labels of the scenario dimension, which transactions don't add to.
    counts = [(r[0], r[1], r[2]) for r in transitions.collect()]
    shares = stationary_shares(counts)
    ranked = sorted(shares, key=lambda x: (-x[1], x[0] is not None, x[0]))
    rows = [(s, v, i + 1) for i, (s, v) in enumerate(ranked)]
    return tables.spark.createDataFrame(rows, STEADY_STATE_SCHEMA)


FORECASTS = {
    "monthly_spend_forecast": monthly_spend_forecast,
    "category_steady_state": category_steady_state,
}
