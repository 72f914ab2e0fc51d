"""Validation of incoming pairs, with invalid and duplicate rows quarantined."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, when

from idpair.functions.ids import ZERO_ID, is_well_formed
from idpair.operators.bags import expand_bag, subtract_bag
from idpair.operators.joins import semi_join
from idpair.sources.keys import LINK_KEY
from idpair.sources.schemas import PAIRS, check_schema
from idpair.sources.tables import table_path
from idpair.storage.files import join_path, require_absent
from idpair.storage.parquet import write_table
from idpair.storage.workspace import materialize, resolve_output_folder


def first_validation_error() -> Column:
    """Return a pair's first row-level validation error, or null if it is valid."""
    old_ifa = col("old_ifa")
    new_ifa = col("new_ifa")
    return (
        when(old_ifa.isNull() | new_ifa.isNull(), "missing_id")
        .when(~is_well_formed(old_ifa) | ~is_well_formed(new_ifa), "malformed_id")
        .when((old_ifa == ZERO_ID) | (new_ifa == ZERO_ID), "zero_id")
        .when(lower(old_ifa) == lower(new_ifa), "same_id")
        .when(col("device_old").isNull() | col("device_new").isNull(), "missing_device")
    )


def ingest_pairs(pairs: DataFrame, folder: str) -> DataFrame:
    """Split ``pairs`` into ``<folder>/accepted`` and ``<folder>/quarantine``; return their union.

    The earliest copy of each valid row by ``landed_at`` is accepted. All other rows are quarantined
    with the rejection reason in ``verdict``.
    """
    check_schema(pairs, PAIRS.schema, PAIRS.name)
    accepted_folder, quarantine_folder = (
        join_path(folder, name) for name in ("accepted", "quarantine")
    )
    require_absent(pairs.sparkSession, accepted_folder, quarantine_folder)

    valid_pairs = pairs.filter(first_validation_error().isNull())
    deduplicated = valid_pairs.groupBy(*pairs.drop("landed_at").columns).agg(
        F.min("landed_at").alias("landed_at")
    )
    accepted = write_table(deduplicated.select(*pairs.columns), accepted_folder)

    invalid_pairs = pairs.withColumn("verdict", first_validation_error()).dropna(
        subset="verdict"
    )
    duplicates = _find_duplicate_rows(valid_pairs, accepted).withColumn(
        "verdict", lit("repeat")
    )
    quarantined = write_table(invalid_pairs.unionByName(duplicates), quarantine_folder)
    return accepted.withColumn("verdict", lit("ok")).unionByName(quarantined)


def _find_duplicate_rows(valid_pairs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the multiset difference of the valid rows and the accepted rows.

    Full rows are compared only for links that occur more than once. Rows are counted rather than
    ranked, so a heavily duplicated row does not cause task skew.
    """
    key = [*LINK_KEY, "data_month"]
    duplicate_keys = materialize(
        valid_pairs.groupBy(*key).count().filter(col("count") > 1)
    )
    all_copies, accepted_copies = (
        semi_join(df, duplicate_keys, key) for df in (valid_pairs, accepted)
    )
    return expand_bag(subtract_bag(all_copies, accepted_copies))


def pair_intake_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate incoming pairs, write the accepted and quarantined rows, and return the verdicts."""
    pairs = spark.read.parquet(table_path(data_dir, PAIRS))
    ingested = ingest_pairs(pairs, resolve_output_folder(spark, output, "intake"))
    return ingested.select("market", "data_month", "old_ifa", "new_ifa", "verdict")
