"""Text forms used in the wallet reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from walletscope.functions.arithmetic import int_div


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_text(numerator, denominator) -> Column:
    """``numerator / denominator`` as a percentage with two decimals, e.g. ``1,234.56%``.

    Rounds half away from zero with exact integer arithmetic on basis points:
    ``bp = (20000*n + sign(n)*d) div (2*d)`` for integers ``n`` and ``d > 0``.
    Gives NULL when either side is NULL or the denominator is not positive,
    and never prints ``-0.00%``.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    half = F.when(n < 0, -d).otherwise(d)
    bp = F.when(d > 0, int_div(n * 20000 + half, d * 2))
    magnitude = F.abs(bp)
    whole = F.format_number(int_div(magnitude, F.lit(100)), 0)
    frac = F.lpad((magnitude % 100).cast("string"), 2, "0")
    sign = F.when(bp < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(bp.isNotNull(), F.concat(sign, whole, F.lit("."), frac, F.lit("%")))


def like_pattern_regex(pattern: str) -> str:
    """Anchored regular expression for a LIKE pattern with ``[a-b]`` character classes.

    ``%`` matches any run and ``_`` any one character; bracket classes pass through.
    """
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch in "[]-^":
            out.append(ch)
        elif ch.isalnum() or ch == " ":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "^" + "".join(out) + "$"
