"""Current telco profiles, with one row per id so that joins never fan out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from idpair.maintenance.deliveries import DELIVERY_COLUMN, IncrementalTable
from idpair.sources.keys import ID_KEY
from idpair.sources.schemas import TELCO, TELCO_ATTRIBUTES
from idpair.sources.tables import read_table
from idpair.storage.versioned import VersionedTable
from idpair.storage.workspace import resolve_output_folder


def get_current_profiles_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the current profiles table at ``folder``.

    Each attribute is stored with the month and landing time of its source row, and the latest
    non-null value is kept. This makes merges idempotent and independent of delivery order.
    """
    return IncrementalTable(
        VersionedTable(spark, folder), _summarise_deliveries, _merge_summaries
    )


def _versioned_attribute(attribute: str) -> Column:
    value = col(attribute)
    return when(
        value.isNotNull(), struct("data_month", "landed_at", value.alias("value"))
    )


def _summarise_deliveries(telco: DataFrame) -> DataFrame:
    return (
        telco.dropna(subset="ifa")
        .groupBy(*ID_KEY, DELIVERY_COLUMN)
        .agg(
            *(
                F.max(_versioned_attribute(name)).alias(name)
                for name in TELCO_ATTRIBUTES
            ),
            F.min("data_month").alias("first_month"),
            F.max("data_month").alias("last_month"),
        )
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    max_exprs = (
        F.max(name).alias(name)
        for name in (DELIVERY_COLUMN, *TELCO_ATTRIBUTES, "last_month")
    )
    return summaries.groupBy(*ID_KEY).agg(
        *max_exprs, F.min("first_month").alias("first_month")
    )


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """Extract each attribute's value from the stored profiles, dropping its version metadata."""
    values = (col(name)["value"].alias(name) for name in TELCO_ATTRIBUTES)
    return profiles.select("market", "ifa", *values, "first_month", "last_month")


def telco_profile_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new or changed telco deliveries into the current profiles table."""
    table = get_current_profiles_table(
        spark, resolve_output_folder(spark, output, "current_profiles")
    )
    return flatten_profiles(table.merge(read_table(spark, data_dir, TELCO)))
