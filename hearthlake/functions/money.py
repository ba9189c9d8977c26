"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums depend on summation order, and therefore on partitioning. Totals that are
compared, ranked or rounded are computed as decimals with a scale of 6 to keep them deterministic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_SCALE = 6

# Spark's maximum precision of 38 must also cover the scale and headroom for sums and percentages.
INTEGER_DIGITS = 27

_AMOUNT_TYPE = f"decimal({INTEGER_DIGITS + DECIMAL_SCALE},{DECIMAL_SCALE})"
_INTEGRAL_TYPE = "decimal(38,0)"


def to_decimal_amount(amount: Column | str) -> Column:
    """Cast an amount to a decimal with scale 6. Overflow raises an error that reports the value."""
    name, value = (
        (amount, F.col(amount)) if isinstance(amount, str) else ("amount", amount)
    )
    suffix = f" is too large for exact arithmetic, which ends below 1e{INTEGER_DIGITS}"
    error = F.raise_error(
        F.concat(F.lit(f"The {name} "), value.cast("string"), F.lit(suffix))
    )
    return F.when(F.abs(value) >= 10.0**INTEGER_DIGITS, error).otherwise(
        value.cast(_AMOUNT_TYPE)
    )


def compare_to_mean(amount: str, total: Column, count: Column) -> Column:
    """Return the sign (1, 0 or -1) of ``amount - total / count``; null if either side is null."""
    difference = F.try_subtract(F.try_multiply(to_decimal_amount(amount), count), total)
    # An overflowing product exceeds any total in magnitude, so fall back to the amount's sign.
    return F.when(
        total.isNotNull(), F.signum(F.coalesce(difference.cast("double"), amount))
    )


def _truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate towards zero. Plain decimal division would round the last digit."""
    return ((dividend - dividend % divisor) / divisor).cast(_INTEGRAL_TYPE)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact ratio rounded once, half away from zero; null for a zero denominator."""
    divisor = F.when(denominator != 0, F.abs(denominator))
    magnitude = _truncated_quotient(
        F.abs(numerator) * (2 * 10**scale) + divisor, divisor * 2
    )
    signed = F.when((numerator < 0) != (denominator < 0), -magnitude).otherwise(
        magnitude
    )
    return (signed / 10**scale).cast("double")


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change of exact totals to two decimals; null for a zero or null base."""
    return rounded_ratio((current - previous) * 100, previous, 2)


def mean_sort_key(total: Column, count: Column) -> Column:
    """Build a sort key that preserves the exact ordering and ties of ``total / count``.

    The key holds the mean's integer part, its millionths and 24 further digits, enough to
    distinguish any two means of up to 10^12 amounts each. It is null when there are no amounts.
    """
    millionths = (total % count * 10**DECIMAL_SCALE).cast(_INTEGRAL_TYPE)
    remainder = (millionths % count) * F.lit(str(10**24)).cast(_INTEGRAL_TYPE)
    return F.when(
        count > 0,
        F.struct(
            _truncated_quotient(total, count).alias("units"),
            _truncated_quotient(millionths, count).alias("millionths"),
            _truncated_quotient(remainder, count).alias("further_digits"),
        ),
    )
