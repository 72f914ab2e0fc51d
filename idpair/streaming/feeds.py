"""Helpers for reading file streams and starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from idpair.session import get_parallelism, settings
from idpair.sources.schemas import Table
from idpair.sources.tables import read_table, table_path
from idpair.storage import files

# Process a file backlog in micro-batches of this size, so an interruption loses at most one batch.
BACKLOG_BATCH_BYTES = 2**40


def read_feed(
    spark: SparkSession, path: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with the table's declared schema."""
    if files.is_file(spark, path):
        # File streams only accept directories and globs; braces turn the file name into a glob.
        folder, name = path.rsplit("/", 1)
        path = files.join_path(folder, f"{{{name}}}")
    reader = spark.readStream.schema(table.schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Validate a source table's schema, then stream its files in no particular order."""
    read_table(spark, data_dir, table)
    return read_feed(spark, table_path(data_dir, table), table, BACKLOG_BATCH_BYTES)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query that resumes from ``<folder>/checkpoint``.

    ``every`` is the trigger interval, such as "1 minute". If it is None, the query processes all
    available files and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query_settings = {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        "spark.sql.session.timeZone": "UTC",
    }
    with settings(spark, query_settings):
        checkpoint = files.join_path(folder, "checkpoint")
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
