"""Shares, profiles, summaries and distributions over grouped rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions.arithmetic import exact_mean, integer_mean


def share_of_total(df: DataFrame, by: Sequence[str], measure: Column, within: Sequence[str] = (),
                   value_name: str = "num_trans", total_name: str = "total_num_trans") -> DataFrame:
    """One row per ``by`` group with ``measure``, its parent total and nothing else.

    The parent total sums the groups sharing ``within`` (the grand total when empty).
    The window runs over the grouped rows, whose number is bounded by the labels.
    """
    grouped = df.groupBy(*by).agg(measure.alias(value_name))
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return grouped.withColumn(total_name, F.sum(value_name).over(w))


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of a total order (planned as a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(k)


def entity_profile(df: DataFrame, entity: str | Sequence[str],
                   counts: Mapping[str, str] = (), distincts: Mapping[str, str] = (),
                   sums: Mapping[str, str] = (), mins: Mapping[str, str] = (),
                   maxs: Mapping[str, str] = (), grain: Sequence[str] = ()) -> DataFrame:
    """One row per entity: row counts, distinct counts, sums, minimums and maximums.

    Each mapping goes from output name to input column. Counts ignore NULL.

    ``grain`` names finer columns (holding every distinct-counted column) at which
    the rows are first pre-aggregated: counts, sums, minimums and maximums are
    partial there and combined per entity, and the distinct counts then run over
    one row per (entity, grain) instead of expanding every input row once per
    distinct column.
    """
    keys = [entity] if isinstance(entity, str) else list(entity)
    counts, distincts, sums = dict(counts), dict(distincts), dict(sums)
    mins, maxs = dict(mins), dict(maxs)
    if grain:
        fine = list(grain)
        missing = set(distincts.values()) - set(fine)
        if missing:
            raise ValueError(f"grain must hold the distinct-counted columns {sorted(missing)}")
        partial = df.groupBy(*keys, *fine).agg(
            *[F.count(c).alias(f"_n_{n}") for n, c in counts.items()],
            *[F.sum(c).alias(f"_s_{n}") for n, c in sums.items()],
            *[F.min(c).alias(f"_lo_{n}") for n, c in mins.items()],
            *[F.max(c).alias(f"_hi_{n}") for n, c in maxs.items()])
        outer = ([F.coalesce(F.sum(f"_n_{n}"), F.lit(0)).alias(n) for n in counts]
                 + [F.count_distinct(c).alias(n) for n, c in distincts.items()]
                 + [F.sum(f"_s_{n}").alias(n) for n in sums]
                 + [F.min(f"_lo_{n}").alias(n) for n in mins]
                 + [F.max(f"_hi_{n}").alias(n) for n in maxs])
        return partial.groupBy(*keys).agg(*outer)
    aggs = ([F.count(c).alias(n) for n, c in counts.items()]
            + [F.count_distinct(c).alias(n) for n, c in distincts.items()]
            + [F.sum(c).alias(n) for n, c in sums.items()]
            + [F.min(c).alias(n) for n, c in mins.items()]
            + [F.max(c).alias(n) for n, c in maxs.items()])
    return df.groupBy(*keys).agg(*aggs)


def metric_summary(df: DataFrame, metrics: Mapping[str, str],
                   integer_mean_columns: Sequence[str] = ()) -> DataFrame:
    """One labelled min / max / mean row per metric, from a single aggregation pass.

    ``metrics`` maps label to column. Means of ``integer_mean_columns`` truncate
    toward zero; the others are exact sum / count as doubles.
    """
    aggs, structs = [], []
    for i, (label, column) in enumerate(metrics.items()):
        mean = integer_mean(column) if column in integer_mean_columns else exact_mean(column)
        aggs += [F.min(column).cast("long").alias(f"min_{i}"),
                 F.max(column).cast("long").alias(f"max_{i}"),
                 mean.cast("double").alias(f"avg_{i}")]
        structs.append(F.struct(F.lit(label).alias("metric"),
                                F.col(f"min_{i}").alias("min_value"),
                                F.col(f"max_{i}").alias("max_value"),
                                F.col(f"avg_{i}").alias("avg_value")))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def frequency_table(df: DataFrame, column: str, entity: str,
                    count_name: str = "num_customers") -> DataFrame:
    """Number of entities (non-NULL ``entity`` values) at each value of ``column``."""
    return df.groupBy(column).agg(F.count(entity).alias(count_name))


def band_index(value, upper_bounds: Sequence[int]) -> Column:
    """Position of the first band whose inclusive upper bound holds ``value``.

    Values above the last bound, and NULL, fall in the overflow band
    ``len(upper_bounds)``.
    """
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for i, bound in enumerate(upper_bounds):
        expr = F.when(v <= bound, i) if expr is None else expr.when(v <= bound, i)
    return expr.otherwise(len(upper_bounds))


def band_label(index: Column, labels: Sequence[str]) -> Column:
    """Label of a band position; ``labels`` holds one per band including overflow."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index + 1)


def binned_histogram(df: DataFrame, value: str, upper_bounds: Sequence[int],
                     labels: Sequence[str], aggregates: Mapping[str, Column],
                     label_name: str = "band") -> DataFrame:
    """Aggregates per upper-inclusive band of ``value``: non-empty bands only, in band order.

    ``aggregates`` maps output name to aggregate expression.
    """
    pos = band_index(value, upper_bounds)
    aggs = [expr.alias(name) for name, expr in aggregates.items()]
    return (df.groupBy(pos.alias("_band")).agg(*aggs)
            .withColumn(label_name, band_label(F.col("_band"), labels))
            .orderBy("_band")
            .select(label_name, *aggregates.keys()))
