"""Streaming enrichment of incoming pairs, ahead of the monthly build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode_outer
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from idpair.operators import profiles
from idpair.operators.joins import lookup_join
from idpair.operators.switches import NEW_VENDOR, OLD_VENDOR
from idpair.sources.keys import MARKET_MONTH_KEY, OWNER_MONTH_KEY
from idpair.sources.schemas import LISTS, PAIRS, TELCO
from idpair.sources.tables import read_homes, read_tables
from idpair.storage.files import join_path
from idpair.storage.versioned import VersionedTable
from idpair.storage.workspace import resolve_output_folder
from idpair.streaming.batches import cached, create_idempotent_writer
from idpair.streaming.feeds import start, stream_table

ENRICHED_PAIRS_SCHEMA = """
    market string, data_month int, old_ifa string, new_ifa string, old_vendor string,
    new_vendor string, carrier string, lifestages string, home_geohash6 string
"""


def enrich(
    switches: DataFrame, telco: DataFrame, lists: DataFrame, homes: DataFrame
) -> DataFrame:
    """Add the old ID's carriers, lifestages and home geohash for the month, one row per carrier.

    The monthly sources are filtered to the months present in ``switches``.
    """
    months = [month for (month,) in switches.select("data_month").distinct().collect()]
    month_filter = col("data_month").isin(months)
    lookups = [
        profiles.telco_by_month(telco.filter(month_filter), switches).select(
            *OWNER_MONTH_KEY, "carriers"
        ),
        profiles.lifestages_by_month(lists.filter(month_filter), switches),
        profiles.home_by_month(homes, switches),
    ]
    return lookup_join(switches, lookups, OWNER_MONTH_KEY).select(
        *switches.columns,
        explode_outer("carriers").alias("carrier"),
        array_join("lifestages", ",").alias("lifestages"),
        "home_geohash6",
    )


def start_enrichment(
    pairs: DataFrame,
    telco: DataFrame,
    lists: DataFrame,
    homes: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich the ``pairs`` stream from three static tables and append it to the output table.

    Each micro-batch uses a batch join, which is stateless and allows skewed IDs to be salted.
    """
    table = _open_table(pairs.sparkSession, folder)
    switches = pairs.select(
        *MARKET_MONTH_KEY,
        "old_ifa",
        "new_ifa",
        col(OLD_VENDOR).alias("old_vendor"),
        col(NEW_VENDOR).alias("new_vendor"),
    )

    def append_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            table.append(enrich(batch, telco, lists, homes), label)

    return start(
        pairs.sparkSession,
        create_idempotent_writer(switches, table, append_batch),
        folder,
        every,
    )


def read_enriched_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows committed by the enrichment job at ``folder``."""
    return _open_table(spark, folder).read(StructType.fromDDL(ENRICHED_PAIRS_SCHEMA))


def _open_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, join_path(folder, "table"))


def stream_enriched_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the pair files added since the last run with carrier, list and home data."""
    folder = resolve_output_folder(spark, output, "enriched_pairs")
    sources = [*read_tables(spark, data_dir, TELCO, LISTS), read_homes(spark, data_dir)]
    start_enrichment(
        stream_table(spark, data_dir, PAIRS), *sources, folder
    ).awaitTermination()
    return read_enriched_pairs(spark, folder)
