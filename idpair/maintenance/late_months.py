"""Partition-level refresh of the published flattened pairs for late-arriving data.

The table is a plain Parquet folder partitioned by market and month. A refreshed partition is
written to a staging path and then swapped in. The old partition is archived under ``_superseded``.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from idpair.functions.columns import coalesce_zero
from idpair.operators.flatten import flatten_rows
from idpair.operators.switches import switches
from idpair.sources.keys import MARKET_MONTH_KEY
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table
from idpair.storage import files
from idpair.storage.parquet import read_written, write_table
from idpair.storage.workspace import resolve_output_folder

BUILD_COUNTS_PATH = "_build/counts"


def publish(pairs: DataFrame, cut: str, folder: str) -> None:
    """Build the table from rows that landed before the UTC cutoff ``cut`` and record row counts."""
    staging_path = files.make_temp_path(pairs.sparkSession, folder)
    staged_df = write_table(
        _flatten_switches(pairs.filter(~_landed_since(cut))),
        staging_path,
        MARKET_MONTH_KEY,
    )
    write_table(
        _count_rows(staged_df, "rows_before"),
        files.join_path(staging_path, BUILD_COUNTS_PATH),
    )
    files.publish(pairs.sparkSession, staging_path, folder)


def refresh(pairs: DataFrame, cut: str, folder: str) -> DataFrame:
    """Rebuild partitions with rows landed at or after ``cut``; return all partitions' row counts.

    Partitions are rebuilt from all their source rows, because two switches can flatten to the same
    row and become indistinguishable from duplicates. Rerun to recover from an interruption.
    """
    spark = pairs.sparkSession
    initial_counts = spark.read.parquet(files.join_path(folder, BUILD_COUNTS_PATH))
    late_partitions = (
        pairs.filter(_landed_since(cut)).select(*MARKET_MONTH_KEY).distinct().collect()
    )
    predicates = (
        (col("market") == code) & (col("data_month") == month)
        for code, month in late_partitions
    )
    in_late_partition = reduce(or_, predicates, lit(False))

    staging_path = files.make_temp_path(spark, folder)
    rebuilt_df = write_table(
        _flatten_switches(pairs.filter(in_late_partition)),
        staging_path,
        MARKET_MONTH_KEY,
    )
    for market, month in late_partitions:
        partition_dirs = (f"market={market}", f"data_month={month}")
        files.archive_and_publish(
            spark,
            *(
                files.join_path(root, *partition_dirs)
                for root in (staging_path, folder)
            ),
        )
    return (
        _count_rows(read_written(spark, rebuilt_df.schema, folder), "rows_after")
        .join(initial_counts, MARKET_MONTH_KEY, "left")
        .select(
            *MARKET_MONTH_KEY,
            coalesce_zero("rows_before").alias("rows_before"),
            "rows_after",
            in_late_partition.alias("rewritten"),
        )
    )


def _flatten_switches(pairs: DataFrame) -> DataFrame:
    return flatten_rows(switches(pairs))


def _landed_since(cut: str) -> Column:
    return col("landed_at") >= lit(cut).cast("timestamp_ntz")


def _count_rows(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*MARKET_MONTH_KEY).agg(count("*").alias(count_column))


def late_month_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: str = "2021-07-01 00:00:00",
) -> DataFrame:
    """Publish the pairs landed before ``cut`` if not yet published, then refresh with late rows."""
    pairs = read_table(spark, data_dir, PAIRS)
    folder = resolve_output_folder(spark, output, "published_pairs")
    if not files.exists(spark, files.join_path(folder, BUILD_COUNTS_PATH)):
        publish(pairs, cut, folder)
    return refresh(pairs, cut, folder)
