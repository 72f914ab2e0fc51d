"""Handset replacement reports: successor models and model age at switch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, floor, row_number, when

from idpair.functions.devices import release_year
from idpair.operators.switches import NEW_NAME, OLD_NAME, OLD_VENDOR, count_switches
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table


def count_model_flows(pairs: DataFrame) -> DataFrame:
    """Count ``switches`` per market, old model and new model, excluding null model names."""
    flows = count_switches(pairs, ["market"], old_name=OLD_NAME, new_name=NEW_NAME)
    return flows.dropna(subset=["old_name", "new_name"])


def rank_successor_models(flows: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each model's ``top_n`` successors and their shares, excluding same-model switches."""
    model_window = Window.partitionBy("market", "old_name")
    return (
        flows.filter(col("old_name") != col("new_name"))
        .select(
            "market",
            "old_name",
            row_number()
            .over(model_window.orderBy(desc("switches"), "new_name"))
            .alias("place"),
            "new_name",
            "switches",
            (col("switches") / F.sum("switches").over(model_window)).alias("share"),
        )
        .filter(col("place") <= top_n)
    )


def top_next_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most common successors of each handset model."""
    return rank_successor_models(count_model_flows(read_table(spark, data_dir, PAIRS)))


def count_switches_by_handset_age(pairs: DataFrame) -> DataFrame:
    """Count switches by old vendor and years since model release (null if unknown or negative)."""
    years = floor(col("data_month") / 100) - release_year(
        "device_old.device_year_of_release"
    )
    age = when(years >= 0, years).cast("int")
    switch_counts = count_switches(
        pairs, ["market"], old_vendor=OLD_VENDOR, age_years=age
    )

    vendor_window = Window.partitionBy("market", "old_vendor")
    known_age_sum = F.sum(when(col("age_years").isNotNull(), col("switches")))
    running_window = vendor_window.orderBy(asc_nulls_first("age_years"))
    return switch_counts.withColumn(
        "cumulative_share",
        known_age_sum.over(running_window) / known_age_sum.over(vendor_window),
    )


def handset_age_at_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's distribution of model age at replacement."""
    return count_switches_by_handset_age(read_table(spark, data_dir, PAIRS))
