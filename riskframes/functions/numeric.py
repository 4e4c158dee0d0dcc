"""Numeric validation, rounding and monetary aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    lit,
    rint,
    sequence,
    signum,
    size,
    try_divide,
    when,
)

from riskframes.functions.columns import ColumnOrName, as_column

_DOUBLE_INTEGER_THRESHOLD = 2.0**52
_MAX_CENTS = 2.0**62


def is_finite(col_name: str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return expr(f"abs(`{col_name}`) < double('infinity')")


def is_positive(col_name: str) -> Column:
    """Check whether a value is finite and greater than zero."""
    return expr(f"`{col_name}` > 0 and `{col_name}` < double('infinity')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def nonzero_or(value: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Return `value`, or `fallback` if it is null or zero."""
    value = as_column(value)
    return when(value != 0, value).otherwise(as_column(fallback))


def round_to(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round half away from zero arithmetically, avoiding the decimal that `round` allocates per value."""
    value = as_column(value)
    scale = 10.0**decimals
    rounded = (value * scale + signum(value) * 0.5).cast("long") / scale
    return when(F.abs(value) < _DOUBLE_INTEGER_THRESHOLD / scale, rounded).otherwise(
        value
    )


def sum_money(amount: ColumnOrName) -> Column:
    """Sum a group's amounts, which must already be rounded to cents.

    Cents are summed as decimals, so the total is exact and independent of row order. If any amount
    is too large or not finite, the group falls back to summing doubles.
    """
    cents = rint(as_column(amount) * 100)
    exact_cents = when(F.abs(cents) < _MAX_CENTS, cents.cast("long")).cast(
        "decimal(28, 0)"
    )
    return (
        when(
            count(exact_cents) == count(cents), F.sum(exact_cents).cast("double")
        ).otherwise(F.sum(cents))
        / 100
    )


def has_variation(value: ColumnOrName) -> Column:
    """Check whether a group has more than one distinct value.

    Variance is unreliable here: merging partial aggregates introduces rounding error even for a constant.
    """
    return F.min(value) < F.max(value)


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return try_divide(array_sum(values), size(values))


def dot_product(left: str, right: str) -> Column:
    """Return the dot product of two non-empty array columns of equal length."""
    indices = sequence(lit(0), size(left) - 1)
    return aggregate(
        indices, lit(0.0), lambda acc, i: acc + col(left)[i] * col(right)[i]
    )
