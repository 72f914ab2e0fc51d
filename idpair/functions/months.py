"""Helpers for yyyyMM integer months and timezone-naive landing timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from idpair.functions.columns import ColumnOrName, as_column


def month_index(month: ColumnOrName) -> Column:
    """Convert a yyyyMM month to a sequential index, so that 202012 and 202101 differ by one."""
    month = as_column(month)
    return (floor(month / 100) * 12 + month % 100 - 1).cast("int")


def previous_month(month: int) -> int:
    """Return the yyyyMM month before ``month``."""
    year, month_of_year = divmod(month, 100)
    return month - 1 if month_of_year > 1 else (year - 1) * 100 + 12


def to_year_month(timestamp: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyyMM integer."""
    return F.year(timestamp) * 100 + F.month(timestamp)
