"""Rating scale helpers and fixed-point division that avoids double rounding."""

from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when
from pyspark.sql.types import DecimalType

LOWEST_RATING = 1
HIGHEST_RATING = 5
STARS = range(LOWEST_RATING, HIGHEST_RATING + 1)
POOR_RATING = 2
MIDDLE_RATING = 3.0
GOOD_RATING = 4


class Rounding(StrEnum):
    """Rounding mode for fixed-point results."""

    HALF_UP = "half_up"
    DOWN = "down"


def is_valid_rating(rating: Column) -> Column:
    """Return whether the rating is an integer from 1 to 5; false for null."""
    return coalesce(rating.isin(*STARS), lit(False))


def clamp_to_scale(score: Column) -> Column:
    return (
        when(score < LOWEST_RATING, float(LOWEST_RATING))
        .when(score > HIGHEST_RATING, float(HIGHEST_RATING))
        .otherwise(score)
    )


def widen_integer(value: Column) -> Column:
    """Cast an integer to decimal so that multiplying two counts cannot overflow."""
    return value.cast(DecimalType(19, 0))


def exact_ratio(
    numerator: Column,
    denominator: Column,
    dtype: DecimalType,
    rounding: Rounding = Rounding.HALF_UP,
) -> Column:
    """Divide an integer by a count, returning null when the count is 0.

    Spark's decimal quotient is already rounded to its own scale, so casting it would round twice
    and turn 4.004999... into 4.01. Integer division avoids that. Ties round away from zero by
    default; ``Rounding.DOWN`` truncates towards zero.
    """
    divisor = when(denominator != 0, widen_integer(denominator))
    dividend = widen_integer(numerator) * (2 * 10**dtype.scale)
    if Rounding(rounding) is Rounding.HALF_UP:
        dividend = dividend + when(numerator < 0, -divisor).otherwise(divisor)
    unscaled_value = call_function("div", dividend, divisor * 2)
    return (widen_integer(unscaled_value) * lit(Decimal(1).scaleb(-dtype.scale))).cast(
        dtype
    )


def jaccard(intersection_size: Column, left_size: Column, right_size: Column) -> Column:
    """Compute Jaccard similarity from set sizes; null when both sets are empty."""
    return try_divide(intersection_size, left_size + right_size - intersection_size)
