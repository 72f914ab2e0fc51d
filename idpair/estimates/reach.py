"""Approximate distinct id counts from compact, mergeable sketches built in a single scan."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from idpair.estimates.merging import aggregate_in_two_stages
from idpair.sources.keys import ID_MONTH_KEY
from idpair.sources.schemas import LISTS, TELCO
from idpair.sources.tables import read_table, read_tables
from idpair.storage.parquet import write_table
from idpair.storage.workspace import resolve_output_folder

# 2**15 HyperLogLog registers: at most 32 KiB, for a standard error of 0.6%.
HLL_BITS = 15

# 2**16 hashes in a theta sketch: at most 1 MiB, for a standard error of 0.4% of the larger set.
THETA_BITS = 16


def _explode_carriers(telco: DataFrame) -> DataFrame:
    return telco.select(
        *ID_MONTH_KEY, explode("cellular_carriers").alias("carrier")
    ).dropna()


def _id_hash() -> Column:
    """Hash the id before sketching, because sketches ignore empty strings."""
    return xxhash64("ifa")


def build_monthly_sketches(telco: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of ids per market, carrier and month."""
    aggregations = {
        "sketch": (hll_sketch_agg(_id_hash(), HLL_BITS), hll_union_agg("sketch"))
    }
    return aggregate_in_two_stages(
        _explode_carriers(telco), ["market", "carrier", "data_month"], aggregations
    )


def estimate_reach_by_range(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per carrier and month range from ``build_monthly_sketches`` output."""
    carrier_key = ["market", "carrier"]
    start_months = collect_list("data_month").over(
        Window.partitionBy(*carrier_key).orderBy("data_month")
    )
    cumulative_window = Window.partitionBy(*carrier_key, "from_month").orderBy(
        "data_month"
    )
    return (
        sketches.withColumn("starts", start_months)
        .withColumn("from_month", explode("starts"))
        .select(
            *carrier_key,
            "from_month",
            col("data_month").alias("to_month"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "reach"
            ),
        )
    )


def approx_carrier_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one sketch per carrier and month, then estimate reach for every month range."""
    sketches = build_monthly_sketches(read_table(spark, data_dir, TELCO))
    return estimate_reach_by_range(
        write_table(sketches, resolve_output_folder(spark, output, "carrier_sketches"))
    )


def estimate_audience_overlaps(telco: DataFrame, lists: DataFrame) -> DataFrame:
    """Estimate the id overlap of each lifestage and carrier by intersecting theta sketches."""
    audience_sketches = _build_theta_sketches(
        lists.dropna(subset="ifa"), "lifestage", "listed"
    )
    carrier_sketches = _build_theta_sketches(
        _explode_carriers(telco), "carrier", "users"
    )
    overlap = theta_sketch_estimate(theta_intersection("listed", "users"))
    return audience_sketches.join(carrier_sketches, "market").select(
        "market", "lifestage", "carrier", overlap.alias("shared_ids")
    )


def _build_theta_sketches(df: DataFrame, group_col: str, sketch_col: str) -> DataFrame:
    aggregations = (
        theta_sketch_agg(_id_hash(), THETA_BITS),
        theta_union_agg(sketch_col, THETA_BITS),
    )
    return aggregate_in_two_stages(
        df, ["market", group_col], {sketch_col: aggregations}
    )


def approx_list_carrier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many ids of each lifestage audience each carrier reaches."""
    return estimate_audience_overlaps(*read_tables(spark, data_dir, TELCO, LISTS))
