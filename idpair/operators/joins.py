"""Salted joins for skewed keys.

Skewed keys are detected from a sample. Their rows are salted across all tasks, and the matching
rows on the other side are replicated for every salt. Sampling affects only the partitioning, never
the join result.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from idpair.session import get_parallelism

# A key is skewed once it reaches about this many rows and this fraction of the mean rows per task.
HEAVY_ROWS = 10_000
SKEW_TASK_SHARE = 0.05
SAMPLED_SHARE = 0.01

_SALT_COL = "_salt"


def lookup_join(
    rows: DataFrame,
    lookups: Sequence[DataFrame],
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Left- or inner-join ``rows``, whose keys may be skewed or null, to each lookup table.

    ``rows`` is shuffled at most once, regardless of the number of lookups. Unless all lookups can
    be broadcast, its keys are sampled eagerly; pass ``keys_from`` to sample a table that has the
    same keys and is cheaper to scan. With ``may_broadcast=False``, the plan does not depend on the
    input size.
    """
    join_keys = list(on)
    if not may_broadcast:
        lookups = [lookup.hint("merge") for lookup in lookups]
    if not (may_broadcast and all(map(fits_broadcast, lookups))):
        is_skewed = detect_skewed_keys(rows if keys_from is None else keys_from, on)
        if is_skewed is not None:
            rows = _add_salt(rows, split=is_skewed)
            lookups = [_add_salt(lookup, copied=is_skewed) for lookup in lookups]
            join_keys.append(_SALT_COL)
    return reduce(
        lambda joined, lookup: joined.join(lookup, join_keys, how), lookups, rows
    ).drop(_SALT_COL)


def prepare_lookup_join(
    rows: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Sample ``rows`` once and return a reusable inner ``lookup_join`` that takes one lookup."""
    is_skewed = detect_skewed_keys(rows, on)
    if is_skewed is None:
        return lambda lookup: rows.join(lookup, list(on))
    salted = _add_salt(rows, split=is_skewed)
    return lambda lookup: salted.join(
        _add_salt(lookup, copied=is_skewed), [*on, _SALT_COL]
    ).drop(_SALT_COL)


def balanced_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join two large tables whose keys may be skewed on either side."""
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(on))
    skewed_left, skewed_right = (
        _or_false(detect_skewed_keys(side, on)) for side in (left, right)
    )
    skewed_right_only = skewed_right & ~skewed_left
    return (
        _add_salt(left, split=skewed_left, copied=skewed_right_only)
        .join(
            _add_salt(right, split=skewed_right_only, copied=skewed_left),
            [*on, _SALT_COL],
        )
        .drop(_SALT_COL)
    )


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``other``, salting skewed keys."""
    return lookup_join(rows, [other.select(*on).distinct()], on, "inner").select(
        *rows.columns
    )


def anti_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other``, salting skewed keys, including null."""
    excluded_keys = other.select(*on).distinct().withColumn("_unwanted", lit(True))
    return (
        lookup_join(rows, [excluded_keys], on)
        .filter(isnull("_unwanted"))
        .drop("_unwanted")
    )


def detect_skewed_keys(rows: DataFrame, on: Sequence[str]) -> Column | None:
    """Return a predicate matching the keys skewed in ``rows``, or ``None`` if there are none.

    The predicate works on any table with the ``on`` columns. Only the hashes of the skewed keys
    are collected to the driver.
    """
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in on))
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy("key")
        .count()
    )
    skewed = find_skewed_groups(
        counts, "count", least=HEAVY_ROWS * SAMPLED_SHARE
    ).collect()
    return key_hash.isin([row.key for row in skewed]) if skewed else None


def find_skewed_groups(groups: DataFrame, load_col: str, least: float) -> DataFrame:
    """Return the skewed groups, with their load relative to the mean task's as ``task_share``.

    The result has at most twenty groups per task.
    """
    mean_task_load = groups.agg(F.sum(load_col)).scalar() / get_parallelism(
        groups.sparkSession
    )
    return (
        groups.filter(col(load_col) >= least)
        .withColumn("task_share", col(load_col) / mean_task_load)
        .filter(col("task_share") >= SKEW_TASK_SHARE)
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _add_salt(
    rows: DataFrame, split: Column | None = None, copied: Column | None = None
) -> DataFrame:
    """Hash ``split`` rows to one salt, replicate ``copied`` rows to all, and give the rest salt 0.

    The salt is derived from a row's content and input partition, so exact duplicates are spread
    out too, and a retried task assigns the same salts as its first attempt.
    """
    num_salts = get_parallelism(rows.sparkSession)
    hashed_salt = pmod(
        F.hash(spark_partition_id(), *_hashable_columns(rows)), lit(num_salts)
    )
    first_salt = lit(0) if split is None else when(split, hashed_salt).otherwise(0)
    salted = rows.withColumn(_SALT_COL, first_salt)
    if copied is None:
        return salted
    last_salt = when(copied, num_salts - 1).otherwise(col(_SALT_COL))
    return salted.withColumn(_SALT_COL, explode(sequence(_SALT_COL, last_salt)))


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, casting to string those Spark cannot hash (with maps or variants)."""
    return [
        col(name).cast("string") if "map<" in dtype or "variant" in dtype else col(name)
        for name, dtype in rows.dtypes
    ]


def _or_false(predicate: Column | None) -> Column:
    return lit(False) if predicate is None else predicate
