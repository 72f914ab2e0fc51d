"""Retention, churn and acquisition counts per vendor over a sliding seven-day window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit, sequence, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from idpair.functions.months import to_year_month
from idpair.operators.switches import NEW_VENDOR, OLD_VENDOR
from idpair.reports.vendors import OUTCOMES, outcome_totals, explode_vendor_outcomes
from idpair.sources.schemas import PAIR_VENDORS
from idpair.storage.files import join_path
from idpair.storage.versioned import VersionedTable
from idpair.storage.workspace import resolve_output_folder
from idpair.streaming.batches import cached, create_idempotent_writer
from idpair.streaming.feeds import start, stream_table

WINDOW_DAYS = 7
WINDOW_KEY = ["window_start", "market", "vendor", "window_month"]
WINDOWS_SCHEMA = """
    window_start date, market string, vendor string, kept bigint, lost bigint, gained bigint,
    window_month int
"""


def count_window_outcomes(pairs: DataFrame) -> DataFrame:
    """Count vendor outcomes in seven-day ``landed_at`` windows starting at each UTC midnight.

    Rows are pre-aggregated by day, so only the daily totals are exploded into seven windows.
    """
    switches = pairs.select(
        "market",
        to_date("landed_at").alias("day"),
        col(OLD_VENDOR).alias("old_vendor"),
        col(NEW_VENDOR).alias("new_vendor"),
    )
    daily_counts = (
        explode_vendor_outcomes(switches)
        .groupBy("day", "market", "vendor")
        .agg(*outcome_totals(lit(1)))
    )
    window_starts = explode(sequence(date_sub("day", WINDOW_DAYS - 1), "day"))
    windows = daily_counts.withColumn("window_start", window_starts)
    return _sum_window_counts(
        windows.withColumn("window_month", to_year_month("window_start"))
    )


def start_vendor_windows(
    pairs: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Add each batch's ``count_window_outcomes`` to the stored counts, including all late rows."""
    table = _open_table(pairs.sparkSession, folder)

    def merge_batch(batch: DataFrame, label: str) -> None:
        with cached(count_window_outcomes(batch)) as batch_counts:
            affected_partitions = table.partitions_of(batch_counts)
            existing_df = table.read(StructType.fromDDL(WINDOWS_SCHEMA)).filter(
                table.within(affected_partitions)
            )
            merged_df = _sum_window_counts(existing_df.unionByName(batch_counts)).hint(
                "rebalance", "window_month"
            )
            table.replace_partitions(merged_df, label, affected_partitions)

    return start(
        pairs.sparkSession,
        create_idempotent_writer(pairs, table, merge_batch),
        folder,
        every,
    )


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in OUTCOMES)
    )


def read_vendor_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the window counts committed by the job at ``folder``."""
    return (
        _open_table(spark, folder)
        .read(StructType.fromDDL(WINDOWS_SCHEMA))
        .drop("window_month")
    )


def _open_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, join_path(folder, "table"), ["window_month"])


def stream_vendor_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the seven-day counts per vendor from the pair files added since the last run."""
    folder = resolve_output_folder(spark, output, "vendor_windows")
    start_vendor_windows(
        stream_table(spark, data_dir, PAIR_VENDORS), folder
    ).awaitTermination()
    return read_vendor_windows(spark, folder)
