"""Exact global percent rank without sending every row through one task.

``percent_rank().over(Window.orderBy(x))`` has no partition key, so Spark moves
the whole input into a single task. Here the rank of a value is instead the
number of rows ordered before it, computed on the table of distinct values:

* a small value domain (days, counts) is ranked in one small window and
  broadcast back, its size having been measured first;
* a large domain (amounts) is cut into ordered ranges at approximate quantiles.
  Each range gets its row offset from a prefix sum over the few range totals,
  and values are ranked within their range in parallel. Equal values always fall
  in the same range, so the approximation only affects balance, never results.

The input is read twice (once for the statistics, once for the ranks); callers
should checkpoint an expensive input first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.operators.combine import checked_broadcast

# Number of ordered value ranges that are ranked each for itself.
DEFAULT_RANGES = 256


def _value_counts(df: DataFrame, value: str) -> DataFrame:
    return df.groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))


def _less_than_ranged(vc: DataFrame, cuts: Sequence[float]) -> DataFrame:
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_vd", outputCol="_b").transform(
        vc.withColumn("_vd", F.col("_v").cast("double"))).drop("_vd")
    totals = bucketed.groupBy("_b").agg(F.sum("_cnt").alias("_bt"))
    # One row per range: a proven small table, so the window and broadcast are cheap.
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_bt").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_b", "_off")
    within = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    return (bucketed.join(F.broadcast(offsets), "_b")
            .withColumn("_less", F.col("_off") + F.coalesce(F.sum("_cnt").over(within), F.lit(0)))
            .drop("_b", "_off"))


def ordered_values(df: DataFrame, value: str, ranges: int = DEFAULT_RANGES) -> tuple[DataFrame, int, int]:
    """The distinct non-NULL values of ``value`` with their place in the sorted column.

    Returns ``(values, nonnull, nulls)``: ``values`` has one row per distinct
    value with ``_v`` (the value), ``_cnt`` (rows holding it) and ``_less``
    (non-NULL rows with a smaller value); the counts are of non-NULL and NULL
    rows. Runs one small eager job for the statistics.
    """
    vc = _value_counts(df, value)
    stats = vc.agg(
        F.sum(F.when(F.col("_v").isNotNull(), F.col("_cnt"))).alias("nonnull"),
        F.sum(F.when(F.col("_v").isNull(), F.col("_cnt"))).alias("nulls"),
        F.percentile_approx("_v", [i / ranges for i in range(1, ranges)], 10_000).alias("cuts"),
    ).collect()[0]
    values = vc.where(F.col("_v").isNotNull())
    return _less_than_ranged(values, stats["cuts"] or [0.0]), stats["nonnull"] or 0, stats["nulls"] or 0


def exact_percent_rank(df: DataFrame, value: str, output: str, descending: bool = False,
                       ranges: int = DEFAULT_RANGES,
                       values_of: DataFrame | None = None) -> DataFrame:
    """Add ``output`` = (rank - 1) / (n - 1) of ``value`` over all rows, 0 when n = 1.

    Equal values share the lowest rank. NULL is the lowest value: first when
    ascending, last when descending. Runs one small eager job for statistics.
    ``values_of`` (default ``df``) is where the values are counted: pass a
    cheaper table holding exactly the same rows' values, such as the
    checkpointed input of a chain of ranks, so the statistics do not recompute
    the chain.
    """
    source = df if values_of is None else values_of
    ranked, nonnull, nulls = ordered_values(source, value, ranges)
    n = nonnull + nulls
    if descending:
        before = F.lit(nonnull) - F.col("_less") - F.col("_cnt")
        null_before = F.lit(nonnull)
    else:
        before = F.lit(nulls) + F.col("_less")
        null_before = F.lit(0)
    ranked = ranked.select(F.col("_v").alias("_rv"), before.alias("_before"))
    joined = df.join(ranked, df[value] == ranked["_rv"], "left")
    position = F.when(F.col(value).isNull(), null_before).otherwise(F.col("_before"))
    pct = F.lit(0.0) if n <= 1 else position.cast("double") / F.lit(float(n - 1))
    return joined.withColumn(output, pct).drop("_rv", "_before")


def totals_before(values: DataFrame, group: Sequence[str], value: str, totals: Sequence[str],
                  ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``<total>_before``: the sum of each total over the smaller values of the row's group.

    ``values`` has one row per group and value (NULL is the smallest value) and is read twice.
    Groups are few, their values may be many: these are summed up in ordered ranges, as in
    :func:`ordered_values`, so no group is one task.
    """
    from pyspark.ml.feature import Bucketizer

    points = values.agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10_000)).first()[0]
    splits = [float("-inf"), *sorted({float(p) for p in points or [0]}), float("inf")]
    found = Bucketizer(splits=splits, inputCol="_vd", outputCol="_b", handleInvalid="keep").transform(
        values.withColumn("_vd", F.col(value).cast("double"))).drop("_vd")
    found = found.withColumn("_b", F.when(F.col(value).isNull(), -1.0).otherwise(F.col("_b")))
    earlier = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = found.groupBy(*group, "_b").agg(*(F.sum(t).alias(t) for t in totals)).select(
        *group, "_b", *(F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"_off_{t}") for t in totals))
    within = Window.partitionBy(*group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    before = [(F.col(f"_off_{t}") + F.coalesce(F.sum(t).over(within), F.lit(0))).alias(f"{t}_before") for t in totals]
    return found.join(checked_broadcast(offsets), [*group, "_b"]).select(*values.columns, *before)


def percent_rank_within(df: DataFrame, group: Sequence[str], value: str, output: str,
                        descending: bool = False, values_of: DataFrame | None = None) -> DataFrame:
    """:func:`exact_percent_rank` for each group of its own. Groups are few and never NULL."""
    source = df if values_of is None else values_of
    counts = source.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    placed = totals_before(counts, group, value, ["_cnt"])
    sizes = checked_broadcast(source.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")))
    n, less = F.col("_n"), F.col("_cnt_before")
    position = n - less - F.col("_cnt") if descending else less
    ranks = placed.join(sizes, [*group]).select(
        *(F.col(g).alias(f"_{g}") for g in group), F.col(value).alias("_rv"),
        F.when(n <= 1, 0.0).otherwise(position.cast("double") / (n - 1)).alias(output))
    same = [df[g] == ranks[f"_{g}"] for g in group] + [df[value].eqNullSafe(ranks["_rv"])]
    return df.join(checked_broadcast(ranks), same).drop("_rv", *(f"_{g}" for g in group))


def concentration(df: DataFrame, value: str, top_fractions: Sequence[float],
                  share_names: Sequence[str], ranges: int = DEFAULT_RANGES) -> DataFrame:
    """One row: how concentrated the non-NULL ``value`` column is.

    Columns: ``num_entities``, ``total_value``, one share per fraction p (the
    part of the total held by the ceil(p * n) largest values) and ``gini``.
    With values sorted ascending, the Gini coefficient is
    2 * sum(i * x_i) / (n * sum(x)) - (n + 1) / n. Equal values fill consecutive
    positions, so both sums come from the table of distinct values and their
    counts of smaller values; no global sort of the rows is needed.
    """
    ranked, n, _ = ordered_values(df, value, ranges)
    v, c, less = F.col("_v"), F.col("_cnt"), F.col("_less")
    greater = F.lit(n) - less - c
    tops = []
    for fraction, name in zip(top_fractions, share_names):
        k = F.lit(int(math.ceil(fraction * n)))
        copies = F.least(F.greatest(k - greater, F.lit(0)), c)
        tops.append(F.sum(v * copies).alias(f"_top_{name}"))
    positions = c.cast("double") * less + c.cast("double") * (c + 1) / 2
    sums = ranked.agg(F.sum(v * c).alias("total_value"),
                      F.sum(v.cast("double") * positions).alias("_weighted"), *tops)
    total = F.col("total_value")
    nonzero = (F.lit(n) > 0) & (total != 0)
    shares = [F.when(nonzero, F.col(f"_top_{name}") / total).alias(name) for name in share_names]
    gini = F.when(nonzero, F.lit(2.0) * F.col("_weighted") / (F.lit(float(n)) * total)
                  - F.lit((n + 1) / n if n else 0.0))
    return sums.select(F.lit(n).cast("long").alias("num_entities"),
                       F.coalesce(total, F.lit(0)).alias("total_value"), *shares,
                       gini.alias("gini"))


def tier(rank_column: str, cuts: Sequence[float] = (0.25, 0.5, 0.75)) -> F.Column:
    """Tier 1 for a rank up to the first cut, 2 up to the second, ... (upper bounds inclusive)."""
    r = F.col(rank_column)
    expr = None
    for i, cut in enumerate(cuts):
        expr = F.when(r <= cut, i + 1) if expr is None else expr.when(r <= cut, i + 1)
    return expr.otherwise(len(cuts) + 1)
