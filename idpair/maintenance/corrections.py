"""The current pairs table, where each correction supersedes the previous version of a pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, to_date

from idpair.functions.columns import max_struct
from idpair.maintenance.deliveries import DELIVERY_COLUMN, IncrementalTable
from idpair.sources.keys import LINK_KEY, MARKET_MONTH_KEY
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table
from idpair.storage.versioned import VersionedTable
from idpair.storage.workspace import resolve_output_folder

PAIR_KEY = [*LINK_KEY, "data_month"]

# Columns stored for a version of a pair, in the order used to rank versions.
VERSION_COLUMNS = ["landed_at", "old_device_name", "new_device_name"]


def get_current_pairs_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the current pairs table at ``folder``.

    ``landings`` counts each pair's versions per delivery, so merging the same delivery again does
    not double-count them.
    """
    return IncrementalTable(
        VersionedTable(spark, folder), _summarise_deliveries, _merge_summaries
    )


def _summarise_deliveries(pairs: DataFrame) -> DataFrame:
    return (
        pairs.dropna(subset=["old_ifa", "new_ifa"])
        .withColumn("old_device_name", col("device_old.device_name"))
        .withColumn("new_device_name", col("device_new.device_name"))
        .groupBy(*PAIR_KEY, DELIVERY_COLUMN)
        .agg(
            max_struct(*VERSION_COLUMNS).alias("last"),
            count_distinct("landed_at").alias("landings"),
        )
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in ("last", "landings"))
    return summaries.groupBy(*PAIR_KEY, DELIVERY_COLUMN).agg(*max_exprs)


def with_version_counts(stored_pairs: DataFrame) -> DataFrame:
    """Return each pair's latest version with its ``versions`` count and last landing date."""
    agg_exprs = F.max("last").alias("last"), F.sum("landings").alias("versions")
    return (
        stored_pairs.groupBy(*PAIR_KEY)
        .agg(*agg_exprs)
        .select(
            *MARKET_MONTH_KEY,
            "old_ifa",
            "new_ifa",
            "last.old_device_name",
            "last.new_device_name",
            "versions",
            to_date("last.landed_at").alias("last_landed"),
        )
    )


def pair_corrections_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new or changed pair deliveries into the current pairs table."""
    table = get_current_pairs_table(
        spark, resolve_output_folder(spark, output, "current_pairs")
    )
    return with_version_counts(table.merge(read_table(spark, data_dir, PAIRS)))
