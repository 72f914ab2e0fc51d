"""Bags (multisets): tables with many duplicates, stored as distinct rows with occurrence counts.

Joining sources with duplicate keys causes row explosion. These joins multiply the counts instead,
and duplicates are expanded only in the final step, evenly across the cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

from idpair.operators.fan_out import fan_out_join
from idpair.session import get_parallelism

COPIES_COL = "copies"

# Maximum copies of a row exploded from one array, and approximate output rows per task.
BLOCK_ROWS = 4096
ROWS_PER_TASK = 100_000_000


def tally(rows: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias(COPIES_COL))


def subtract_bag(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the multiset difference of ``rows`` and ``other_df`` as distinct rows with counts."""
    signed_df = rows.withColumn(COPIES_COL, lit(1)).unionByName(
        other_df.withColumn(COPIES_COL, lit(-1))
    )
    net_counts_df = signed_df.groupBy(*rows.columns).agg(
        F.sum(COPIES_COL).alias(COPIES_COL)
    )
    return net_counts_df.filter(col(COPIES_COL) > 0)


def join_bags(
    bag_df: DataFrame,
    source_dfs: Sequence[DataFrame],
    join_key: str,
    all_light: bool = False,
    null_rows: float = 0,
) -> DataFrame:
    """Left-join the bags in ``source_dfs`` to ``bag_df`` on ``join_key``, multiplying their counts.

    This is equivalent to joining the expanded rows. A row with a null key or no match in a source
    is kept once, with nulls. Counts are cast to double, since their product can exceed 64 bits;
    they are exact up to 2**53. ``all_light`` and ``null_rows`` are passed to ``fan_out_join``.
    """
    count_cols = [f"_copies_{index}" for index in range(len(source_dfs))]
    renamed_dfs = [
        df.withColumnRenamed(COPIES_COL, name)
        for df, name in zip(source_dfs, count_cols)
    ]
    factors = (coalesce(name, lit(1)) for name in count_cols)
    copies = math.prod(factors, start=col(COPIES_COL).cast("double"))
    joined_df = fan_out_join(bag_df, renamed_dfs, join_key, all_light, null_rows)
    return joined_df.withColumn(COPIES_COL, copies).drop(*count_cols)


def expand_bag(bag_df: DataFrame, total_rows: float = 0) -> DataFrame:
    """Repeat each row of ``bag_df`` according to its count.

    High-count rows are first split across tasks. Copies are generated after that shuffle, one
    block at a time, so they are never shuffled or held in memory. If ``total_rows`` is given, the
    number of tasks is scaled to that output size.
    """
    num_partitions = max(
        get_parallelism(bag_df.sparkSession), math.ceil(total_rows / ROWS_PER_TASK)
    )
    bag_df = bag_df.withColumn(COPIES_COL, col(COPIES_COL).cast("long"))
    value_cols = [name for name in bag_df.columns if name != COPIES_COL]
    num_blocks = _int_div(col(COPIES_COL) + BLOCK_ROWS - 1, lit(BLOCK_ROWS))
    partition_id = pmod(F.hash(*value_cols) + col("_part"), lit(num_partitions)).cast(
        "int"
    )
    partitioned_df = _split_copies(
        bag_df, least(num_blocks, lit(num_partitions))
    ).repartitionById(num_partitions, partition_id)
    repeats = array_repeat(lit(True), col(COPIES_COL).cast("int"))
    return (
        _split_copies(partitioned_df, num_blocks)
        .withColumn("_copy", explode(repeats))
        .select(*value_cols)
    )


def _split_copies(bag_df: DataFrame, num_parts: Column) -> DataFrame:
    """Split each row into ``num_parts`` rows, indexed by ``_part``, dividing its count evenly."""
    exploded_df = bag_df.withColumn("_part", explode(sequence(lit(0), num_parts - 1)))
    return exploded_df.withColumn(
        COPIES_COL, _int_div(col(COPIES_COL) + col("_part"), num_parts)
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
