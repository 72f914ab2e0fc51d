"""Skew-resistant left joins for keys whose matches multiply across inputs.

A key with a thousand rows in each of two inputs is skewed in neither, yet produces a million rows.
Such a key is partitioned over a grid with one axis per input. Each row is hashed to one bucket on
its own axis and replicated along the others, so every combination of rows is joined in exactly one
cell (hypercube join; Afrati and Ullman, 2010).
"""

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from idpair.operators import joins
from idpair.session import get_parallelism
from idpair.sources.tables import union_by_name

_CELL_COL = "_cell"

# ``xxhash64`` skips nulls, so a null key hashes to the seed.
_NULL_HASH = 42


def fan_out_join(
    df: DataFrame,
    right_dfs: Sequence[DataFrame],
    key: str,
    all_light: bool = False,
    null_rows: float = 0,
) -> DataFrame:
    """Left-join ``df`` to each of ``right_dfs`` on ``key``.

    Runs one job up front to detect skewed keys, unless ``all_light`` declares that no non-null key
    is skewed. In that case ``null_rows`` gives the number of rows with a null key; if it is large,
    those rows are spread across all tasks.
    """
    sides = [df, *(right_df.dropna(subset=key) for right_df in right_dfs)]
    grids = (
        _build_null_key_grid(sides, null_rows)
        if all_light
        else _build_skew_grids(sides, key)
    )
    if grids is None:
        return _left_join_all(sides, [key])

    shape_cols = [f"_axes_{axis}" for axis in range(len(sides))]
    salted_sides = [
        _assign_grid_cells(side, axis, grids, key).withColumnRenamed(
            "_axes", shape_cols[axis]
        )
        for axis, side in enumerate(sides)
    ]
    joined = _left_join_all(salted_sides, [key, _CELL_COL])
    for axis in range(1, len(sides)):
        # Drop false non-matches: a split side has rows for the key, even if none are in this cell.
        was_split = coalesce(col(shape_cols[0])[axis] > 1, lit(False))
        joined = joined.filter(~was_split | col(shape_cols[axis]).isNotNull())
    return joined.drop(_CELL_COL, *shape_cols)


def _left_join_all(sides: Sequence[DataFrame], on: list[str]) -> DataFrame:
    # Fix the partition count, or Spark would coalesce the partitions because the input is small.
    left = sides[0].repartition(get_parallelism(sides[0].sparkSession), *on)
    return reduce(lambda joined, side: joined.join(side, on, "left"), sides[1:], left)


def _build_skew_grids(sides: Sequence[DataFrame], key: str) -> DataFrame | None:
    """Return the hash (``_key``) and grid shape (``_axes``) of each skewed key, if there are any.

    The result has at most twenty keys per task.
    """
    hashed_keys = union_by_name(
        side.select(xxhash64(key).alias("key"), lit(axis).alias("axis"))
        for axis, side in enumerate(sides)
    )
    counts = [count_if(col("axis") == axis) for axis in range(len(sides))]
    output_rows = math.prod(
        (greatest(count, lit(1.0)) for count in counts[1:]), start=counts[0]
    )
    key_stats = hashed_keys.groupBy("key").agg(
        array(*counts).alias("counts"), greatest(output_rows, *counts).alias("work")
    )
    skewed = joins.find_skewed_groups(
        key_stats, "work", least=joins.HEAVY_ROWS
    ).collect()
    if not skewed:
        return None
    # Each cell is a small fraction of a task's load, so hash partitioning balances the tasks.
    shapes = [
        _compute_grid_shape(row.counts, cells=row.task_share / joins.SKEW_TASK_SHARE)
        for row in skewed
    ]
    grids = pa.table({"_key": [row.key for row in skewed], "_axes": shapes})
    return broadcast(sides[0].sparkSession.createDataFrame(grids))


def _build_null_key_grid(
    sides: Sequence[DataFrame], null_rows: float
) -> DataFrame | None:
    """Build a grid like ``_build_skew_grids`` when only the null key can be skewed.

    Null keys never match, so only the first side is split.
    """
    if null_rows < joins.HEAVY_ROWS:
        return None
    spark = sides[0].sparkSession
    shape = [math.ceil(get_parallelism(spark) / joins.SKEW_TASK_SHARE)] + [1] * (
        len(sides) - 1
    )
    return broadcast(
        spark.createDataFrame(pa.table({"_key": [_NULL_HASH], "_axes": [shape]}))
    )


def _compute_grid_shape(counts: Sequence[int], cells: float) -> list[int]:
    """Size a grid by doubling the axis with the most rows per bucket until it has enough cells.

    A key missing from the first side produces no rows, so its grid has no cells.
    """
    shape = [min(counts[0], 1)] + [1] * (len(counts) - 1)
    while 0 < math.prod(shape) < cells:
        shape[max(range(len(shape)), key=lambda axis: counts[axis] / shape[axis])] *= 2
    return shape


def _assign_grid_cells(
    side: DataFrame, axis: int, grids: DataFrame, key: str
) -> DataFrame:
    """Replicate each row once per grid cell it belongs to; non-skewed keys use only cell 0."""
    shape, one = col("_axes"), lit(1).cast("long")
    num_cells, stride = (
        aggregate(lengths, one, lambda product, length: product * length)
        for lengths in (shape, F.slice(shape, 1, axis))
    )
    bucket = pmod(F.hash(*side.columns), shape[axis])
    bucket_cells = transform(
        sequence(lit(0), (num_cells / shape[axis]).cast("long") - 1),
        lambda i: (i - i % stride) * shape[axis] + bucket * stride + i % stride,
    )
    cell_ids = when(shape.isNull(), array(lit(0))).when(num_cells > 0, bucket_cells)
    return side.join(grids, xxhash64(key) == col("_key"), "left").select(
        *side.columns, shape, explode(cell_ids).alias(_CELL_COL)
    )
