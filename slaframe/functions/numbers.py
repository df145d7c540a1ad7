"""Numeric column helpers: rates, percent change and one-decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate(within: Column, over: Column) -> Column:
    """100 * within / (within + over), unrounded; 0.0 when nothing is judged."""
    judged = within + over
    return F.when(judged == 0, F.lit(0.0)).otherwise(F.lit(100.0) * within / judged)


def pct_change(current: Column, previous: Column, zero_to_zero: bool = True) -> Column:
    """Percent change from ``previous`` to ``current``.

    With ``zero_to_zero`` (the comparison tables) 0 to 0 is 0.0 and any other
    change from 0 is null.  Without it (the wording of findings) a zero or
    null ``previous`` always gives null and a null ``current`` counts as 0.
    """
    if not zero_to_zero:
        cur = F.coalesce(current, F.lit(0))
        return F.when((previous.isNull()) | (previous == 0), F.lit(None).cast("double")).otherwise(
            F.lit(100.0) * (cur - previous) / previous
        )
    return (
        F.when((previous == 0) & (current == 0), F.lit(0.0))
        .when(previous == 0, F.lit(None).cast("double"))
        .otherwise(F.lit(100.0) * (current - previous) / previous)
    )


def round1(x: Column) -> Column:
    """Round a double to one decimal, exact binary halves to even.

    ``format_number`` rounds the exact binary value half-to-even, which is how
    Python's ``round(x, 1)`` behaves; ``round``/``bround`` on doubles go through
    the shortest decimal text and can differ at values such as 0.35.
    """
    return F.regexp_replace(F.format_number(x, 1), ",", "").cast("double")


def format1(x: Column) -> Column:
    """One-decimal text of a double, rounded as :func:`round1`, without grouping."""
    return F.regexp_replace(F.format_number(x, 1), ",", "")
