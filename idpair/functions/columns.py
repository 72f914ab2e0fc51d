"""General column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def sum_where(condition: Column, col: ColumnOrName) -> Column:
    """Sum ``col`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(when(condition, as_column(col)).otherwise(0))


def coalesce_zero(col: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return coalesce(col, lit(0))


def max_struct(*order_cols: ColumnOrName) -> Column:
    """Return the maximum struct of ``order_cols`` in each group, with nulls sorting lowest.

    Unlike a ranking window, this is partially aggregated before the shuffle, so a skewed key
    shuffles only one row per task.
    """
    return F.max(struct(*order_cols))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return each group's non-null ``value`` with the highest ``count``, the smallest on ties."""
    value = as_column(value)
    sort_key = struct((-as_column(count)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
