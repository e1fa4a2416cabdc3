"""Overflow-safe arithmetic for any 32-bit rating and for counts in the billions."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    sqrt,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import DecimalType

WIDE_INTEGER = DecimalType(38, 0)
_LOW_BITS = 31


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def meets_min_ratio(count: Column, total: Column, min_ratio: float) -> Column:
    """Check ``count / total >= min_ratio`` in integer arithmetic, so the boundary is exact."""
    threshold = Fraction(min_ratio).limit_denominator()
    return count * threshold.denominator >= total * threshold.numerator


def sum_of_products(x: str, y: str) -> Column:
    """Aggregate the exact sum of ``x * y`` for 32-bit columns, as a ``WIDE_INTEGER``.

    Summing just three such products can overflow a bigint, and decimal sums are slow. The high and
    low bits are therefore summed separately as bigints, which is safe for up to 2**32 rows, and
    combined once per group.
    """
    product = col(x).cast("long") * col(y)
    high_sum = F.sum(shiftright(product, _LOW_BITS))
    low_sum = F.sum(product.bitwiseAND(2**_LOW_BITS - 1))
    return high_sum.cast(WIDE_INTEGER) * 2**_LOW_BITS + low_sum


def scaled_covariance(x: str, y: str) -> Column:
    """Aggregate the population covariance times the squared row count, as an exact integer."""
    return F.count("*") * sum_of_products(x, y) - F.sum(x).cast(WIDE_INTEGER) * F.sum(y)


def cosine(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute cosine similarity from a dot product and two squared norms; null if a norm is 0."""
    return try_divide(xy.cast("double"), sqrt(xx.cast("double") * yy.cast("double")))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
