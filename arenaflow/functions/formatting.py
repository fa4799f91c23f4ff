"""Number formatting and rate arithmetic of the hero statistics."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

FRAMES_PER_SECOND = 30


def two_decimals(x: Column) -> Column:
    """Text with two decimals, rounding the exact binary value half to even."""
    return F.call_function("format_number", x, F.lit("0.00"))


def whole_seconds(frames: Column) -> Column:
    """Whole seconds in a number of frames (floored)."""
    return F.floor(frames / F.lit(FRAMES_PER_SECOND))


def rate(numerator: Column, frames: Column, truncate_numerator: bool = True,
         zero_is_null: bool = False) -> Column:
    """numerator per whole second of ``frames``.

    Null when either side is null or there is no whole second (a fight under
    30 frames must not fail the job).  Hero totals are truncated toward zero
    before dividing; per-skill damage is not.  With ``zero_is_null`` a zero
    numerator gives null as well.
    """
    num = numerator.try_cast("bigint").cast("double") if truncate_numerator else numerator
    secs = whole_seconds(frames)
    ok = secs != 0
    if zero_is_null:
        ok = ok & (num != 0)
    return F.when(ok, num / secs)


def exact_sum(x: Column, window: WindowSpec | None = None) -> Column:
    """Sum of a double column, over a window if given, that does not depend on row order or partitioning.

    Adding doubles in a different order can change the last bits, and a rate
    written with two decimals can then flip at a rounding tie.  Amounts given to
    10 decimal places are summed exactly as wide decimals and rounded back to double
    once.  If any amount is finer, not finite or too large for that, all are
    summed as doubles.
    """
    over = (lambda total: total.over(window)) if window is not None else (lambda total: total)
    wide = x.try_cast("decimal(38,10)")
    fits = over(F.bool_and(F.coalesce(wide.cast("double") == x, x.isNull())))
    return F.coalesce(F.when(fits, over(F.try_sum(wide)).cast("double")), over(F.sum(x)))
