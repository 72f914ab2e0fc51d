"""Approximate price percentiles from a bounded-size quantile sketch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from idpair.functions.devices import usable_price
from idpair.operators.flatten import SIDES
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table

PERCENTILES = [10, 25, 50, 75, 90, 99]

# The relative rank error of a reported price is at most 1 / ACCURACY.
ACCURACY = 2000


def estimate_price_percentiles(pairs: DataFrame) -> DataFrame:
    """Estimate ``PERCENTILES`` of usable prices per market, month and side, with exact counts."""
    group_cols = ["market", "data_month"]
    prices = pairs.select(
        *group_cols,
        *(usable_price(f"device_{side}.price").alias(side) for side in SIDES),
    )
    quantiles = percentile_approx(
        "price", [percentile / 100 for percentile in PERCENTILES], ACCURACY
    )
    price_by_percentile = map_from_arrays(lit(PERCENTILES), quantiles)
    return (
        prices.unpivot(group_cols, list(SIDES), "side", "price")
        .dropna(subset="price")
        .groupBy(*group_cols, "side")
        .agg(count("*").alias("prices"), price_by_percentile.alias("found"))
        .select("*", explode("found").alias("percentile", "price"))
        .select(*group_cols, "side", "percentile", "prices", "price")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles of old and new handsets per market and month."""
    return estimate_price_percentiles(read_table(spark, data_dir, PAIRS))
