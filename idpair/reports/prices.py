"""Handset upgrades, downgrades and price changes by owner segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode_outer, try_divide

from idpair.functions.columns import sum_where
from idpair.functions.devices import parse_price_grade, usable_price
from idpair.operators.joins import lookup_join
from idpair.operators.median import exact_median
from idpair.operators.profiles import affluence_by_month
from idpair.operators.switches import switches
from idpair.sources.keys import OWNER_MONTH_KEY
from idpair.sources.schemas import AFFLUENCE, PAIRS
from idpair.sources.tables import read_tables
from idpair.storage.workspace import materialize

SEGMENT_KEY = ["market", "affluence", "old_pricegrade"]


def summarize_price_changes(pairs: DataFrame, affluence: DataFrame) -> DataFrame:
    """Summarize grade and price changes per market, affluence band and old price grade.

    A switch is counted under each band its old id had that month, or under null if it had none.
    """
    price_changes = materialize(_count_price_steps(pairs, affluence))
    counts = [
        F.sum(name).alias(name) for name in ("switches", "upgrades", "downgrades")
    ]
    priced_switches = sum_where(col("step").isNotNull(), "switches")
    medians = exact_median(price_changes, SEGMENT_KEY, "step", "switches")
    return (
        price_changes.unionByName(medians, allowMissingColumns=True)
        .groupBy(*SEGMENT_KEY)
        .agg(
            *counts,
            priced_switches.alias("priced"),
            try_divide(F.sum(col("step") * col("switches")), priced_switches).alias(
                "mean_step"
            ),
            F.max("median").alias("median_step"),
        )
    )


def _count_price_steps(pairs: DataFrame, affluence: DataFrame) -> DataFrame:
    old = col("device_old")
    new = col("device_new")
    old_price, new_price = (
        usable_price(device.price).cast("double") for device in (old, new)
    )
    switch_rows = switches(pairs).select(
        *OWNER_MONTH_KEY,
        old.pricegrade.alias("old_pricegrade"),
        (parse_price_grade(old.pricegrade) - parse_price_grade(new.pricegrade)).alias(
            "grades_up"
        ),
        (new_price - old_price).alias("step"),
    )
    bands = affluence_by_month(affluence, pairs).select(*OWNER_MONTH_KEY, "bands")
    return (
        lookup_join(switch_rows, [bands], OWNER_MONTH_KEY, keys_from=pairs)
        .withColumn("affluence", explode_outer("bands"))
        .groupBy(*SEGMENT_KEY, "step")
        .agg(
            count("*").alias("switches"),
            count_if(col("grades_up") > 0).alias("upgrades"),
            count_if(col("grades_up") < 0).alias("downgrades"),
        )
    )


def price_moves_by_affluence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report upgrades, downgrades and price changes by affluence and old price grade."""
    return summarize_price_changes(*read_tables(spark, data_dir, PAIRS, AFFLUENCE))
