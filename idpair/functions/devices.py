"""Parse and clean the free-text and unreliable fields of a device record."""

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_extract, regexp_replace, struct, when

from idpair.functions.columns import ColumnOrName, as_column

# Characters to strip from a release year such as "2019_november".
YEAR_NOISE_PATTERN = "[a-z_]"


def clean_year(year: ColumnOrName) -> Column:
    """Strip lowercase ASCII letters and underscores from the year, as shown on the dashboard.

    No other cleaning is applied, so "unknown" becomes empty and "2019_q4" becomes "20194".
    """
    return regexp_replace(year, YEAR_NOISE_PATTERN, "")


def release_year(year: ColumnOrName) -> Column:
    """Parse the cleaned year as an integer, or return null if it is not exactly four digits."""
    cleaned = clean_year(year)
    return when(cleaned.rlike(r"\A[0-9]{4}\z"), cleaned).cast("int")


def usable_price(price: ColumnOrName) -> Column:
    """Return the price if it is finite and positive, else null. Spark sorts NaN above infinity."""
    price = as_column(price)
    return when((price > 0) & (price < float("inf")), price)


def parse_price_grade(price_grade: ColumnOrName) -> Column:
    """Parse a single-digit price grade (lower is more expensive); return null for other values."""
    price_grade = as_column(price_grade)
    return when(price_grade.rlike(r"\A[0-9]\z"), price_grade).cast("int")


def os_version_sort_key(major_os: ColumnOrName) -> Column:
    """Return a key that sorts by the first number in ``major_os``, or null if it has no digits.

    The key is a (length, digits) struct, so numbers of any length compare without overflow.
    """
    digits = regexp_extract(major_os, "0*([0-9]+)", 1)
    return when(
        digits != "", struct(length(digits).alias("length"), digits.alias("digits"))
    )
