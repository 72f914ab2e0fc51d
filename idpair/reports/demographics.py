"""Switch counts for every combination of the dashboard's filters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline_outer,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from idpair.operators.profiles import select_matching_owners
from idpair.operators.switches import NEW_VENDOR, count_switches
from idpair.sources.keys import OWNER_KEY, OWNER_MONTH_KEY
from idpair.sources.schemas import AFFLUENCE, PAIRS, TELCO
from idpair.sources.tables import read_tables

# The bit set in the ``rolled_up`` bitmask when a dimension is rolled up.
DIMENSION_BITS = {"gender": 8, "age_cat": 4, "affluence": 2, "new_vendor": 1}

# Dimensions whose values come from the same source row and must stay together.
SOURCE_DIMENSIONS = {"profiles": ("gender", "age_cat"), "bands": ("affluence",)}


def build_filter_cube(
    pairs: DataFrame, telco: DataFrame, affluence: DataFrame
) -> DataFrame:
    """Count switches and distinct old ids by gender, age, affluence and new vendor.

    Covers all 16 grouping sets. An id can have several values per dimension, so subtotals are not
    additive and a plain cube would double-count it. Each switch is instead exploded to the distinct
    cube cells it belongs to.
    """
    cells = _aggregate_owner_groups(pairs, telco, affluence).withColumn(
        "rolled_up", explode(sequence(lit(0), lit(sum(DIMENSION_BITS.values()))))
    )
    for source, dimensions in SOURCE_DIMENSIONS.items():
        cells = cells.select("*", inline_outer(_rolled_up_values(source, dimensions)))
    return (
        cells.withColumn(
            "new_vendor", _null_if_rolled_up("new_vendor", col("new_vendor"))
        )
        .groupBy("market", "rolled_up", *DIMENSION_BITS)
        .agg(
            F.sum("switches").alias("switches"),
            (F.sum("single_ids") + count_distinct("recurring_id")).alias("old_ids"),
        )
    )


def _aggregate_owner_groups(
    pairs: DataFrame, telco: DataFrame, affluence: DataFrame
) -> DataFrame:
    """Join switches to owner attributes and pre-aggregate, keeping distinct id counts exact.

    Most ids have one month and one new vendor. These reduce to an additive count, ``single_ids``,
    so only recurring ids are carried individually through the 16-way explode.
    """
    switch_counts = count_switches(pairs, OWNER_MONTH_KEY, new_vendor=NEW_VENDOR)
    sources = (telco, affluence.withColumnRenamed("final_affluence", "affluence"))
    for source, (name, dimensions) in zip(sources, SOURCE_DIMENSIONS.items()):
        values = sort_array(collect_set(struct(*dimensions))).alias(name)
        attributes = (
            select_matching_owners(source, pairs, OWNER_MONTH_KEY)
            .groupBy(*OWNER_MONTH_KEY)
            .agg(values)
        )
        switch_counts = switch_counts.join(attributes, OWNER_MONTH_KEY, "left")
    return (
        switch_counts.withColumn(
            "id_rows", count("old_ifa").over(Window.partitionBy(*OWNER_KEY))
        )
        .withColumn("recurring_id", when(col("id_rows") > 1, col("old_ifa")))
        .groupBy("market", "new_vendor", "recurring_id", *SOURCE_DIMENSIONS)
        .agg(
            F.sum("switches").alias("switches"),
            count_if(col("id_rows") == 1).alias("single_ids"),
        )
    )


def _rolled_up_values(source: str, dimensions: tuple[str, ...]) -> Column:
    def roll_up(values: Column) -> Column:
        return struct(
            *(_null_if_rolled_up(name, values[name]).alias(name) for name in dimensions)
        )

    return array_distinct(transform(source, roll_up))


def _null_if_rolled_up(dimension: str, value: Column) -> Column:
    return when(col("rolled_up").bitwiseAND(DIMENSION_BITS[dimension]) == 0, value)


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute switch counts for all filters on gender, age, affluence and new vendor."""
    return build_filter_cube(*read_tables(spark, data_dir, PAIRS, TELCO, AFFLUENCE))
