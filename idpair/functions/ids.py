"""Column expressions for validating and normalizing advertising ids."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when

from idpair.functions.columns import ColumnOrName, as_column

# Sentinel reported by every handset that opted out of tracking, so many people share it.
ZERO_ID = "00000000-0000-0000-0000-000000000000"

UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"


def is_tracked(ifa: ColumnOrName) -> Column:
    """Check whether the id identifies a single handset: it is neither null nor the all-zero id."""
    ifa = as_column(ifa)
    return ifa.isNotNull() & (ifa != ZERO_ID)


def nullify_zero_id(ifa: ColumnOrName) -> Column:
    """Replace the all-zero id with null so that it never matches as a join key."""
    return when(is_tracked(ifa), as_column(ifa))


def is_well_formed(ifa: ColumnOrName) -> Column:
    """Check whether the entire id matches the UUID format, ignoring case."""
    return as_column(ifa).rlike(UUID_PATTERN)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparison."""
    return lower(trim(text))
