"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.config import NARROW_BITS


def round_half_even(col: Column, digits: int) -> Column:
    """Scale the double by 10**digits, round half to even, scale back.

    This matches rounding a floating-point array with numpy: the tie is
    decided on the scaled double, not on its decimal text.
    """
    scale = float(10**digits)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def zero_guard(col: Column) -> Column:
    """Replace a zero denominator by 1; nulls stay null."""
    return F.when(col == 0, F.lit(1)).otherwise(col)


def match_kda(kills: Column, deaths: Column, assists: Column) -> Column:
    """Per-match KDA: (kills + assists) / deaths, zero deaths read as one.

    Rounded half to even at two decimals and stored as float; null when any
    counter is null.
    """
    ratio = (kills + assists).cast("double") / zero_guard(deaths).cast("double")
    return round_half_even(ratio, 2).cast("float")


def pooled_kda(kills_sum: Column, deaths_sum: Column, assists_sum: Column) -> Column:
    """(Σkills + Σassists) / Σdeaths with a zero (or empty) death total read as 1.

    Sums that skipped every value count as zero.
    """
    k = F.coalesce(kills_sum, F.lit(0))
    a = F.coalesce(assists_sum, F.lit(0))
    d = F.coalesce(deaths_sum, F.lit(0))
    return (k + a).cast("double") / zero_guard(d).cast("double")


def wrap_integer(col: Column, narrow_type: str) -> Column:
    """Wrap a wide integer into a narrow two's-complement type, as a C cast does."""
    bits = NARROW_BITS[narrow_type]
    half = 1 << (bits - 1)
    wrapped = F.pmod(col.cast("long") + F.lit(half), F.lit(1 << bits)) - F.lit(half)
    return wrapped.cast(narrow_type)


def fits_type(col: Column, narrow_type: str) -> Column:
    """True when a non-null value lies inside the narrow type's range."""
    bits = NARROW_BITS[narrow_type]
    low, high = -(1 << (bits - 1)), (1 << (bits - 1)) - 1
    return col.between(low, high)


def percent(part: Column, whole: Column) -> Column:
    """part / whole × 100 in that order; null when whole is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
