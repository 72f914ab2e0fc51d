"""Point-in-time joins of pairs to former owner attributes, without leakage from later months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from idpair.operators.as_of import join_as_of
from idpair.sources.keys import OWNER_KEY
from idpair.sources.schemas import AFFLUENCE, PAIRS, TELCO, TELCO_ATTRIBUTES
from idpair.sources.tables import read_tables


def join_point_in_time_attributes(
    pairs: DataFrame, telco: DataFrame, affluence: DataFrame
) -> DataFrame:
    """Join each pair row to the latest telco profile and affluence band as of its month.

    Within the most recent eligible month, the row with the latest ``landed_at`` is used.
    """
    histories = [
        _pack_history(telco, "profile", *TELCO_ATTRIBUTES),
        _pack_history(affluence, "band", "final_affluence"),
    ]
    return join_as_of(pairs, histories, OWNER_KEY, "data_month").select(
        *pairs.columns,
        col("profile.data_month").alias("telco_month"),
        *(f"profile.{name}" for name in TELCO_ATTRIBUTES),
        col("band.data_month").alias("affluence_month"),
        col("band.final_affluence").alias("affluence"),
    )


def _pack_history(source: DataFrame, name: str, *columns: str) -> DataFrame:
    """Pack each source row into a struct, so nulls in the selected row are not forward-filled."""
    record = struct("data_month", "landed_at", *columns)
    return source.select(
        "market", col("ifa").alias("old_ifa"), "data_month", record.alias(name)
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each pair with the latest telco profile and affluence band of its month or earlier."""
    pair_projection = PAIRS.only("market", "data_month", "old_ifa", "new_ifa")
    return join_point_in_time_attributes(
        *read_tables(spark, data_dir, pair_projection, TELCO, AFFLUENCE)
    )
