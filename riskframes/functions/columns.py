"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that none of the columns is null. Unlike `dropna`, this does not treat NaN as missing."""
    return expr(" and ".join(f"`{col_name}` is not null" for col_name in col_names))


def is_one_of(col_name: str, codes: Iterable[str]) -> Column:
    """Check whether a column exactly matches one of the given plain string codes. Null input returns null."""
    return expr(f"`{col_name}` in ({', '.join(map(repr, codes))})")


def fill_nulls(defaults: Mapping[str, object]) -> dict[str, Column]:
    """Build a `withColumns` mapping that replaces nulls with defaults. Unlike `fillna`, this preserves NaN."""
    return {
        col_name: coalesce(col_name, lit(value)) for col_name, value in defaults.items()
    }


def argmax_label(label: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the label of the largest non-null value in a group, breaking ties by the smallest label."""
    value = as_column(value)
    candidate = struct((-value).alias("order"), as_column(label).alias("label"))
    return F.min(when(value.isNotNull(), candidate))["label"]
