"""Handset model catalogue derived from the device records in the pairs table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from idpair.functions.columns import most_frequent, sum_where
from idpair.functions.devices import release_year, usable_price
from idpair.functions.ids import normalize_text
from idpair.operators.flatten import SIDES
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table

MODEL_KEY = ["vendor", "model"]


def build_handset_catalogue(pairs: DataFrame) -> DataFrame:
    """Return one row per vendor and model code, ignoring case and surrounding spaces.

    Name and release year are the most frequent values across both sides of all pairs. Raw values
    are aggregated first, so text normalization runs once per variant.
    """
    variant_stats = (
        pairs.select(inline(array(*map(_device_observation, SIDES))))
        .groupBy(*MODEL_KEY, "side", "name", "year")
        .agg(
            count("*").alias("seen"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .withColumns(
            {
                **{name: normalize_text(name) for name in MODEL_KEY},
                "year": release_year("year"),
            }
        )
        .filter((col("vendor") != "") & (col("model") != ""))
    )
    price_aggs = (
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    attributes = ("side", "name", "year")
    attribute_stats = variant_stats.groupingSets(
        [[*MODEL_KEY, name] for name in attributes], *MODEL_KEY, *attributes
    ).agg(F.sum("seen").alias("seen"), *price_aggs)
    return attribute_stats.groupBy(*MODEL_KEY).agg(
        most_frequent("name", "seen").alias("device_name"),
        most_frequent("year", "seen").alias("release_year"),
        *price_aggs,
        *(sum_where(col("side") == side, "seen").alias(f"as_{side}") for side in SIDES),
    )


def _device_observation(side: str) -> Column:
    device = col(f"device_{side}")
    return struct(
        lit(side).alias("side"),
        device["device_vendor"].alias("vendor"),
        device["device_model"].alias("model"),
        device["device_name"].alias("name"),
        device["device_year_of_release"].alias("year"),
        usable_price(device["price"]).alias("price"),
    )


def device_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a handset catalogue from all device records, resolving conflicting spellings."""
    return build_handset_catalogue(read_table(spark, data_dir, PAIRS))
