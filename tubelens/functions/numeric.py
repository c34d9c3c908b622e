"""Exact rounding of integer ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio_half_even(numerator: Column, denominator: Column, digits: int) -> Column:
    """numerator / denominator rounded to ``digits`` decimals, halves to even.

    Both inputs are non-negative integers and the denominator is positive.
    The rounding is done in integer arithmetic, so exact ties are found
    exactly; rounding a floating-point quotient would misplace some of them.
    """
    scale = 10 ** digits
    exact = "decimal(38,0)"  # a count times the scale can exceed a bigint
    den = denominator.cast("bigint")
    whole = F.call_function("div", numerator.cast("bigint"), den)
    scaled = (numerator.cast("bigint") - whole * den).cast(exact) * F.lit(scale).cast("bigint")
    part = F.call_function("div", scaled, den.cast(exact))
    twice_remainder = F.lit(2) * (scaled - part * den)
    odd = (whole % 2 * scale + part) % 2 == 1
    bump = (twice_remainder > den) | ((twice_remainder == den) & odd)
    rounded = whole.cast(exact) * F.lit(scale).cast("bigint") + part + bump.cast("bigint")
    return rounded.cast("double") / F.lit(float(scale))
