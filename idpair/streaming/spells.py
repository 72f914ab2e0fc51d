"""Activity spells (runs of consecutive active months) per ID, updated as late data arrives."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from idpair.functions.columns import coalesce_zero
from idpair.functions.months import previous_month, month_index
from idpair.sources.keys import ID_KEY
from idpair.sources.schemas import TELCO
from idpair.storage.files import join_path
from idpair.storage.versioned import VersionedTable
from idpair.storage.workspace import resolve_output_folder
from idpair.streaming.batches import create_idempotent_writer
from idpair.streaming.feeds import start, stream_table

ACTIVITY_FEED = TELCO.only("market", "data_month", "ifa", "ad_requests")
SPELLS_SCHEMA = """
    market string, ifa string, first_month int, last_month int, profile_rows bigint,
    ad_requests bigint
"""


def build_monthly_spells(telco: DataFrame) -> DataFrame:
    """Aggregate telco rows into one spell per ID and month."""
    return (
        telco.dropna(subset="ifa")
        .groupBy(*ID_KEY, col("data_month").alias("first_month"))
        .agg(
            F.max("data_month").alias("last_month"),
            count("*").alias("profile_rows"),
            coalesce_zero(F.sum("ad_requests")).alias("ad_requests"),
        )
    )


def merge_spells(spells: DataFrame) -> DataFrame:
    """Merge each ID's overlapping or adjacent spells (gaps and islands)."""
    id_window = Window.partitionBy(*ID_KEY).orderBy("first_month")
    preceding_window = id_window.rowsBetween(Window.unboundedPreceding, -1)
    after_gap = (
        month_index("first_month")
        > F.max(month_index("last_month")).over(preceding_window) + 1
    )
    return (
        spells.withColumn("after_gap", after_gap)
        .withColumn("spell", count_if("after_gap").over(id_window))
        .groupBy(*ID_KEY, "spell")
        .agg(
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
            F.sum("profile_rows").alias("profile_rows"),
            F.sum("ad_requests").alias("ad_requests"),
        )
        .drop("spell")
    )


def start_spells(
    telco: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally merge the ``telco`` stream into the spells table.

    The table is the only state, so late rows are never dropped. It is partitioned by spell end
    month, and spells that end too early to merge with a batch are not rewritten.
    """
    spark = telco.sparkSession
    table = _open_table(spark, folder)

    def merge_batch(batch: DataFrame, label: str) -> None:
        (min_month,) = batch.agg(F.min("data_month")).first()
        if min_month is None:
            return
        affected_partitions = [
            month
            for month in table.partitions()
            if int(month) >= previous_month(min_month)
        ]
        existing_df = read_spells(spark, folder).filter(
            table.within(affected_partitions)
        )
        merged_df = merge_spells(existing_df.unionByName(build_monthly_spells(batch)))
        table.replace_partitions(merged_df, label, outdated=affected_partitions)

    activity_df = telco.select("market", "data_month", "ifa", "ad_requests")
    return start(
        spark, create_idempotent_writer(activity_df, table, merge_batch), folder, every
    )


def read_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Read the spells committed by the job at ``folder``."""
    return _open_table(spark, folder).read(StructType.fromDDL(SPELLS_SCHEMA))


def _open_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, join_path(folder, "table"), ["last_month"])


def stream_id_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each ID's activity spells from the telco files added since the last run."""
    folder = resolve_output_folder(spark, output, "spells")
    start_spells(
        stream_table(spark, data_dir, ACTIVITY_FEED), folder
    ).awaitTermination()
    return read_spells(spark, folder)
