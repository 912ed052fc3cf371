"""Stacking yearly fact tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; beyond it the
# join falls back to a shuffle join that adaptive execution can still re-plan.
BROADCAST_ROW_LIMIT = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a large table.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def stack_periods(*frames: DataFrame, distinct: bool = True) -> DataFrame:
    """Stack per-period tables by column name; with ``distinct`` keep identical rows once.

    De-duplication compares whole rows (NULL equal to NULL) within and across inputs.
    """
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.distinct() if distinct else out
