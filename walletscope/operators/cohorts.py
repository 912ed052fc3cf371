"""Monthly and weekly acquisition cohorts and their retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions.calendar import month_diff, month_start


def _period_start(time: str, grain: str) -> F.Column:
    if grain == "month":
        return month_start(time)
    if grain == "week":
        return F.to_date(F.date_trunc("week", F.col(time)))
    raise ValueError(f"grain must be 'month' or 'week', not {grain!r}")


def _age(start: str, end: str, grain: str) -> F.Column:
    if grain == "month":
        return month_diff(start, end)
    return F.floor(F.datediff(F.col(end), F.col(start)) / 7).cast("int")


def entity_periods(df: DataFrame, entity: str, time: str, grain: str = "month") -> DataFrame:
    """Distinct (entity, period start) pairs of non-NULL entities, as ``activity_<grain>``.

    Weeks start on Monday. Reducing to this grain first keeps the later
    per-entity window small (bounded by the calendar) even for an entity that
    makes a large share of all rows.
    """
    return (df.where(F.col(entity).isNotNull())
            .select(entity, _period_start(time, grain).alias(f"activity_{grain}"))
            .distinct())


def entity_months(df: DataFrame, entity: str, time: str) -> DataFrame:
    """Distinct (entity, month start) pairs of non-NULL entities."""
    return entity_periods(df, entity, time, "month")


def cohort_retention(df: DataFrame, entity: str, time: str, grain: str = "month") -> DataFrame:
    """Retention per (cohort period, age) in long form.

    An entity's cohort is the ``grain`` (month or Monday week) of its first row
    in ``df``; age counts periods since then. Entities may skip periods and
    return. Columns: cohort_<grain>, age, active_customers, cohort_size,
    retention_rate.
    """
    activity, cohort = f"activity_{grain}", f"cohort_{grain}"
    em = entity_periods(df, entity, time, grain)
    with_cohort = em.withColumn(cohort, F.min(activity).over(Window.partitionBy(entity)))
    counts = (with_cohort
              .groupBy(cohort, _age(cohort, activity, grain).alias("age"))
              .agg(F.count(entity).alias("active_customers")))
    size = F.max(F.when(F.col("age") == 0, F.col("active_customers"))).over(
        Window.partitionBy(cohort))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention_rate",
                        F.col("active_customers").cast("double") / F.col("cohort_size")))


def retention_matrix(retention: DataFrame, cohort: str, age: str, cell: str,
                     ages: Sequence[int], keys: Sequence[str] = ()) -> DataFrame:
    """One row per cohort, one column per listed age holding ``cell``; NULL where empty.

    The ages are given explicitly so the pivot needs no extra job to find them.
    """
    return (retention.groupBy(cohort, *keys)
            .pivot(age, list(ages))
            .agg(F.first(cell)))
