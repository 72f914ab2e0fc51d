"""Win-back audience lists of each vendor's churned owners."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, regexp_replace, sha2, substring

from idpair.functions.ids import is_tracked
from idpair.operators.switches import NEW_VENDOR, OLD_VENDOR
from idpair.session import get_parallelism
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table
from idpair.storage.parquet import write_table
from idpair.storage.workspace import resolve_output_folder

LIST_PARTITION_COLUMNS = ["market", "vendor", "data_month"]


def find_churned_owners(pairs: DataFrame) -> DataFrame:
    """Return the distinct new ids of owners who changed vendor, by market, old vendor and month."""
    old_vendor = col(OLD_VENDOR)
    new_vendor = col(NEW_VENDOR)
    return (
        pairs.filter(
            (old_vendor != new_vendor)
            & (old_vendor != "")
            & (new_vendor != "")
            & is_tracked("new_ifa")
        )
        .select(
            "market",
            old_vendor.alias("lost_vendor"),
            "data_month",
            col("new_ifa").alias("ifa"),
        )
        .distinct()
    )


def export_lists(owners: DataFrame, folder: str) -> DataFrame:
    """Write ``find_churned_owners`` output to a new folder, partitioned by list, and read it back.

    Range partitioning keeps small lists together and splits large ones across multiple tasks.
    """
    export_df = owners.withColumn("vendor", _folder_name(col("lost_vendor")))
    repartitioned_df = export_df.repartitionByRange(
        get_parallelism(owners.sparkSession), *LIST_PARTITION_COLUMNS, "ifa"
    )
    return write_table(repartitioned_df, folder, LIST_PARTITION_COLUMNS).drop("vendor")


def _folder_name(vendor: Column) -> Column:
    """Return a readable, filesystem-safe vendor name with a hash suffix to avoid collisions.

    Vendor names can be long or differ only in case or padding, so the data files keep the original.
    """
    slug = substring(regexp_replace(vendor, "[^A-Za-z0-9]+", "_"), 1, 40)
    return concat_ws("-", slug, substring(sha2(vendor, 256), 1, 16))


def lost_owner_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the new ids of churned owners for each vendor and month."""
    owners = find_churned_owners(read_table(spark, data_dir, PAIRS))
    return export_lists(owners, resolve_output_folder(spark, output, "lost_owners"))
