"""Exact medians of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, struct

# Adjacent log-scale buckets differ by about 0.1%.
BANDS_PER_LOG_UNIT = 1024


def exact_median(
    counts: DataFrame, by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per group, weighted by ``count_col``.

    Values must be finite. They are first counted in narrow buckets, and only the one or two
    buckets containing the median are sorted, so no task processes a whole group. ``counts`` is read
    twice. Group keys may be null; groups with only null values are omitted.
    """
    value = col(value_col)
    bucket = signum(value).cast("long") * floor(
        log1p(F.abs(value)) * BANDS_PER_LOG_UNIT
    )
    bucketed = counts.dropna(subset=value_col).select(
        struct(*by).alias("group"),
        bucket.alias("band"),
        value_col,
        col(count_col).alias("size"),
    )

    group_window = Window.partitionBy("group")
    median_buckets = (
        bucketed.groupBy("group", "band")
        .agg(F.sum("size").alias("size"))
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("band")) - col("size")
        )
        .filter(_contains_median())
        .drop("size")
    )

    bucket_window = Window.partitionBy("group", "band").orderBy(value_col)
    running_count = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(median_buckets, ["group", "band"])
        .withColumn("below", col("below") + running_count - col("size"))
        .filter(_contains_median())
        .groupBy("group")
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
        .select("group.*", "median")
    )


def _contains_median() -> Column:
    """Check whether the ``size`` ranks after ``below`` include a median rank of ``total``."""
    below, total = col("below"), col("total")
    return (2 * below <= total) & (2 * (below + col("size")) >= total)
