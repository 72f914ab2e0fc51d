"""A k-anonymized export of all switches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    lit,
    row_number,
    size,
    substring,
    when,
)

from idpair.functions.ids import nullify_zero_id
from idpair.operators.joins import lookup_join
from idpair.operators.profiles import home_by_month, telco_by_month
from idpair.operators.switches import NEW_VENDOR, OLD_VENDOR, switches
from idpair.sources.keys import MARKET_MONTH_KEY, OWNER_MONTH_KEY
from idpair.sources.schemas import PAIRS, TELCO
from idpair.sources.tables import read_homes, read_tables
from idpair.storage.files import require_absent
from idpair.storage.parquet import write_table
from idpair.storage.workspace import materialize, resolve_output_folder

GEOHASH_PRECISION = 6


def mask_switches(
    pairs: DataFrame, telco: DataFrame, homes: DataFrame, k: int
) -> DataFrame:
    """Return all switches with ids removed and homes generalized to a k-anonymous ``cell``.

    Geohashes are truncated one character at a time until at least ``k`` ids share a market, gender,
    age and cell. If a group never reaches ``k``, its switches get a null gender, age and cell and
    are marked ``suppressed``.
    """
    vendors = col(OLD_VENDOR).alias("old_vendor"), col(NEW_VENDOR).alias("new_vendor")
    switch_rows = switches(pairs).select(*OWNER_MONTH_KEY, *vendors)
    lookups = [telco_by_month(telco, pairs), home_by_month(homes, pairs)]
    enriched = materialize(
        lookup_join(switch_rows, lookups, OWNER_MONTH_KEY, keys_from=pairs).select(
            *switch_rows.columns,
            array("market", "gender", "age_cat").alias("traits"),
            coalesce("home_geohash6", lit("")).alias("home"),
        )
    )
    is_k_anonymous = col("cell").isNotNull()
    return lookup_join(
        enriched, [_find_k_anonymous_cells(enriched, k)], ["traits", "home"]
    ).select(
        *MARKET_MONTH_KEY,
        "old_vendor",
        "new_vendor",
        when(is_k_anonymous, col("traits")[1]).alias("gender"),
        when(is_k_anonymous, col("traits")[2]).alias("age_cat"),
        "cell",
        (~is_k_anonymous).alias("suppressed"),
    )


def _find_k_anonymous_cells(enriched: DataFrame, k: int) -> DataFrame:
    """Map each combination of ``traits`` and ``home`` to its k-anonymous ``cell``, if it has one.

    Each group starts with at most ``k`` ids, which is enough to check the size threshold. Only
    groups below the threshold are merged.
    """
    ids = enriched.select(
        "traits", "home", nullify_zero_id("old_ifa").alias("id")
    ).distinct()
    rank = row_number().over(Window.partitionBy("traits", "home").orderBy(desc("id")))
    groups = (
        ids.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .groupBy("traits", col("home").alias("cell"))
        .agg(collect_set("id").alias("ids"), collect_set("home").alias("homes"))
    )
    is_k_anonymous = size("ids") >= k
    merge_aggs = [
        array_distinct(flatten(collect_list(name))).alias(name)
        for name in ("ids", "homes")
    ]
    for precision in reversed(range(GEOHASH_PRECISION)):
        cell = when(is_k_anonymous, col("cell")).otherwise(
            substring("cell", 1, precision)
        )
        groups = groups.groupBy(
            "traits", cell.alias("cell"), is_k_anonymous.alias("settled")
        ).agg(*merge_aggs)
    cell_lookup = groups.filter(is_k_anonymous).select(
        "traits", explode("homes").alias("home"), "cell"
    )
    return materialize(cell_lookup)


def masked_switch_export(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Export all switches for external use, generalizing homes to groups of at least ``k`` ids."""
    folder = resolve_output_folder(spark, output, "masked_switches")
    require_absent(spark, folder)
    pairs, telco = read_tables(spark, data_dir, PAIRS, TELCO)
    return write_table(
        mask_switches(pairs, telco, read_homes(spark, data_dir), k), folder
    )
