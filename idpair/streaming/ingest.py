"""Streaming ingestion that flattens and deduplicates incoming pairs.

Duplicates can arrive arbitrarily late, so no watermark could safely expire deduplication state.
Each micro-batch is therefore deduplicated against the output table. Unlike a stateful
``dropDuplicates``, this also aggregates duplicates before the shuffle, so even a row delivered a
billion times causes no task skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from idpair.operators.flatten import flatten_rows
from idpair.sources.keys import MARKET_MONTH_KEY
from idpair.sources.schemas import PAIRS
from idpair.storage.files import join_path
from idpair.storage.parquet import create_empty_df
from idpair.storage.versioned import VersionedTable
from idpair.storage.workspace import resolve_output_folder
from idpair.streaming.batches import create_idempotent_writer
from idpair.streaming.feeds import start, stream_table


def start_ingest(
    pairs: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Flatten the stream and append new rows to a table partitioned by market and month."""
    table = _open_table(pairs.sparkSession, folder)

    def append_batch(batch: DataFrame, label: str) -> None:
        table.append(_deduplicate_batch(batch, table), label)

    writer = create_idempotent_writer(flatten_rows(pairs), table, append_batch)
    return start(pairs.sparkSession, writer, folder, every)


def _deduplicate_batch(batch: DataFrame, table: VersionedTable) -> DataFrame:
    """Return distinct batch rows not already in the table, reading only the batch's partitions."""
    if not table.partitions():
        return batch.distinct()
    matching_partitions_df = table.read().filter(
        table.within(table.partitions_of(batch))
    )
    existing_df = matching_partitions_df.withColumn("stored", lit(True))
    return (
        batch.withColumn("stored", lit(False))
        .unionByName(existing_df)
        .groupBy(*batch.columns)
        .agg(F.max("stored").alias("stored"))
        .filter(~col("stored"))
        .drop("stored")
    )


def read_ingested_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the flattened pairs committed by the ingest job at ``folder``."""
    return _open_table(spark, folder).read(
        flatten_rows(create_empty_df(spark, PAIRS.schema)).schema
    )


def _open_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, join_path(folder, "table"), MARKET_MONTH_KEY)


def stream_pair_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten, deduplicate and store the pairs from files added since the last run."""
    folder = resolve_output_folder(spark, output, "pair_ingest")
    start_ingest(stream_table(spark, data_dir, PAIRS), folder).awaitTermination()
    return read_ingested_pairs(spark, folder)
