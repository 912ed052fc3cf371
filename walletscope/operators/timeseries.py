"""Calendar trends: grouping by period, component pivots, shares, indices, running sums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions.arithmetic import ratio
from walletscope.functions.calendar import sunday_week


def period_columns(time: str, grain: str) -> list[Column]:
    """Period key columns of a timestamp: (year, month), (year, week) or (date)."""
    t = F.col(time)
    if grain == "month":
        return [F.year(t).alias("year"), F.month(t).alias("month")]
    if grain == "week":
        return [F.year(t).alias("year"), sunday_week(t).alias("week")]
    if grain == "day":
        return [F.to_date(t).alias("date")]
    if grain == "hour":
        return [F.date_trunc("hour", t).alias("hour")]
    raise ValueError(f"unknown grain {grain!r}")


def period_trend(df: DataFrame, time: str, grain: str, measures: Mapping[str, Column],
                 by: Sequence[str] = ()) -> DataFrame:
    """Measures per period (and per ``by``); periods without rows are absent."""
    return df.groupBy(*period_columns(time, grain), *by).agg(
        *[m.alias(name) for name, m in measures.items()])


def component_pivot(df: DataFrame, keys: Sequence, component: str,
                    values: Mapping[str, str], fill: int = 0, count: Column | None = None) -> DataFrame:
    """Row counts per listed component side by side, ``fill`` where absent.

    ``count`` says how many rows a row stands for, by default one.

    ``values`` maps output column to the exact component value. A key with rows
    only of unlisted components still gets a row of ``fill``.
    """
    c = F.col(component)
    return df.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(c == v, F.lit(1) if count is None else count).otherwise(0)), F.lit(fill)).cast("long").alias(name)
        for name, v in values.items()])


def component_share(df: DataFrame, columns: Mapping[str, str], total: str) -> DataFrame:
    """Row total of the listed columns and each column's share of it (NULL for a 0 total).

    ``columns`` maps each component column to the name of its share column.
    """
    total_expr = None
    for c in columns:
        total_expr = F.col(c) if total_expr is None else total_expr + F.col(c)
    out = df.withColumn(total, total_expr)
    return out.withColumns({share: ratio(c, total) for c, share in columns.items()})


def index_to_base(df: DataFrame, value: str, order_by: Sequence[str], base: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """The first ``value`` of each series (by ``order_by``) as ``base`` on every row.

    Without ``partition_by`` the window runs over the already aggregated periods.
    """
    w = (Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()).orderBy(
        *order_by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn(base, F.first(value).over(w))


def running_total(df: DataFrame, value: str, order_by: Sequence[str], output: str,
                  reset_by: Sequence[str] = ()) -> DataFrame:
    """Cumulative sum of ``value`` in ``order_by`` order, restarting per ``reset_by``.

    Peers (equal order keys) are included, as with a default RANGE frame.
    """
    w = (Window.partitionBy(*reset_by) if reset_by else Window.partitionBy()).orderBy(
        *order_by).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(output, F.sum(value).over(w))
