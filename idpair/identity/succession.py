"""Resolve old ids to their owners' current ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idpair.functions.columns import max_struct
from idpair.functions.ids import is_tracked
from idpair.operators.graph import resolve_chains
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table


def resolve_ids(pairs: DataFrame) -> DataFrame:
    """Resolve each old id to the last id in its chain, following the latest link at each step."""
    is_id_change = (
        is_tracked("old_ifa") & is_tracked("new_ifa") & (pairs.old_ifa != pairs.new_ifa)
    )
    successors = (
        pairs.filter(is_id_change)
        .groupBy(col("old_ifa").alias("node"))
        .agg(
            max_struct("data_month", "landed_at", "new_ifa")["new_ifa"].alias("target")
        )
    )
    return resolve_chains(successors).select(
        col("node").alias("old_ifa"),
        col("end").alias("current_ifa"),
        col("hops").cast("int"),
        col("end").isNull().alias("ends_in_loop"),
    )


def current_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each old id to its current id by following its chain of handset changes."""
    return resolve_ids(read_table(spark, data_dir, PAIRS))
