"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds, when

from riskframes.functions.columns import ColumnOrName, as_column

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null if it is not a valid date.

    A plain cast would also accept padding, short forms and trailing times.
    """
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
