"""A month-aligned wide table for all markets and months that grows linearly with its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer

from idpair.operators import profiles
from idpair.operators.flatten import flat_columns, flatten_rows
from idpair.operators.joins import lookup_join
from idpair.operators.switches import switches
from idpair.sources.keys import MARKET_MONTH_KEY, OWNER_MONTH_KEY
from idpair.sources.schemas import AFFLUENCE, LISTS, PAIRS, TELCO, TELCO_ATTRIBUTES
from idpair.sources.tables import read_homes, read_table, read_tables
from idpair.storage.parquet import write_table
from idpair.storage.workspace import resolve_output_folder


def build_aligned_rows(
    pairs: DataFrame,
    telco: DataFrame,
    affluence: DataFrame,
    audiences: DataFrame,
    homes: DataFrame,
) -> DataFrame:
    """Build one row per switch, distinct carrier and distinct lifestage of its former owner.

    Each switch keeps its own devices and joins only to source rows from the same month, aggregated
    to one profile, one affluence band and one home. Switches with null or all-zero ids are kept,
    with null attributes.
    """
    lookups = [
        profiles.telco_by_month(telco, pairs),
        profiles.affluence_by_month(affluence, pairs),
        profiles.lifestages_by_month(audiences, pairs),
        profiles.home_by_month(homes, pairs),
    ]
    return lookup_join(
        switches(pairs), lookups, OWNER_MONTH_KEY, keys_from=pairs
    ).select(
        *MARKET_MONTH_KEY,
        *flat_columns(),
        *TELCO_ATTRIBUTES,
        "affluence",
        explode_outer("lifestages").alias("lifestage"),
        "home_geohash6",
        explode_outer("carriers").alias("cellular_carriers"),
    )


def wide_table_month_aligned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the month-aligned wide table, partitioned by market and month."""
    tables = read_tables(spark, data_dir, PAIRS, TELCO, AFFLUENCE, LISTS)
    aligned = build_aligned_rows(*tables, read_homes(spark, data_dir))
    return write_table(
        aligned, resolve_output_folder(spark, output, "aligned"), MARKET_MONTH_KEY
    )


def flat_pairs_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every pair row with its own devices and cleaned years, without a shuffle."""
    return flatten_rows(read_table(spark, data_dir, PAIRS))
