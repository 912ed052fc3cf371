"""Recency / frequency / monetary metrics, tiers and rule-based segments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.functions.text import like_pattern_regex
from walletscope.operators.ranking import exact_percent_rank, percent_rank_within, tier

# Named RFM segments, first match wins. Each pattern is a LIKE pattern over the
# three tier digits (recency, frequency, monetary); tier 1 is the best quarter.
RFM_SEGMENT_RULES = [
    ("111", "Best Customers"),
    ("[3-4][3-4][1-4]", "Lost Bad Customer"),
    ("[3-4]2[1-4]", "Lost Customers"),
    ("21[1-4]", "Almost Lost"),
    ("11[2-4]", "Loyal Customers"),
    ("[1-2][1-3]1", "Big Spenders"),
    ("[1-2]4[1-4]", "New Customers"),
    ("[3-4]1[1-4]", "Hibernating"),
    ("[1-2][2-3][2-4]", "Potential Loyalists"),
]
RFM_DEFAULT_SEGMENT = "unknown"


def rfm_metrics(df: DataFrame, entity: str, time: str, amount: str, as_of: dt.date,
                last_date: Column | None = None) -> DataFrame:
    """Recency (days from the last active date to ``as_of``), frequency (distinct
    active dates) and monetary (sum of ``amount``) per entity.

    ``as_of`` does not filter rows. ``last_date`` overrides how the last active
    date is found (an aggregate expression giving a date).
    """
    day = F.to_date(F.col(time))
    last = last_date if last_date is not None else F.max(day)
    return (df.groupBy(entity)
            .agg(F.datediff(F.lit(as_of), last).alias("recency"),
                 F.count_distinct(day).alias("frequency"),
                 F.sum(amount).alias("monetary")))


def percentile_tiers(df: DataFrame, orderings: Sequence[tuple[str, bool, str, str]],
                     cuts: Sequence[float] = (0.25, 0.5, 0.75),
                     within: Sequence[str] = ()) -> DataFrame:
    """Percent rank and tier per metric, over all rows or ``within`` groups.

    ``orderings`` holds (metric, descending, rank column, tier column). Equal
    metrics share a rank and so a tier; tiers can therefore be uneven or empty.
    Every metric's ranks are counted on ``df`` itself (checkpoint it first), not
    on the output of the previous metric's join.
    """
    out = df
    for metric, descending, rank_name, tier_name in orderings:
        if within:
            out = percent_rank_within(out, within, metric, rank_name, descending, values_of=df)
        else:
            out = exact_percent_rank(out, metric, rank_name, descending=descending, values_of=df)
        out = out.withColumn(tier_name, tier(rank_name, cuts))
    return out


def rule_segments(score: Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label of the first LIKE-with-character-class pattern that ``score`` matches."""
    expr = None
    for pattern, label in rules:
        cond = score.rlike(like_pattern_regex(pattern))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def rfm_score(*tiers: str) -> Column:
    """Tier digits joined as text, e.g. ``142``; NULL tiers count as empty."""
    return F.concat_ws("", *[F.col(t).cast("string") for t in tiers])
