"""Numeric helpers: NaN handling and an order-independent rounded mean."""

from pyspark.sql import Column, functions as F

# Values are fixed to micro-units before summing, so the sum is an exact
# integer and the rounded mean cannot depend on summation order.
_MICRO_DIGITS = 6
_MICRO = 10 ** _MICRO_DIGITS


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    return F.nanvl(c, F.lit(None).cast("double"))


def rounded_mean(c: Column, places: int) -> Column:
    """Mean of ``c`` rounded to ``places`` decimals, halves up.

    Each value is rounded to micro-units and summed as a wide decimal, so huge
    groups cannot overflow and the result is the same whatever the partition
    layout.  NULL when the group has no non-NULL value.
    """
    if not 0 <= places <= 6:
        raise ValueError("places must be between 0 and 6")
    micro = F.floor(c * _MICRO + 0.5).cast("decimal(28,0)")
    scale = 10 ** (_MICRO_DIGITS - places)
    mean_units = F.sum(micro).cast("double") / (F.count(c) * scale)
    return F.floor(mean_units + 0.5) / (10 ** places)

