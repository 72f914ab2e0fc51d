"""Owner migration between platforms and OS versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from idpair.functions.columns import sum_where
from idpair.functions.devices import os_version_sort_key
from idpair.operators.switches import count_switches
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table


def count_platform_switches(pairs: DataFrame) -> DataFrame:
    """Count gross and net switches between platforms, and OS version changes within a platform."""
    switch_counts = count_switches(
        pairs,
        ["market"],
        old_platform="device_old.platform",
        new_platform="device_new.platform",
        old_os="device_old.major_os",
        new_os="device_new.major_os",
    )
    platform_cols = ["old_platform", "new_platform"]
    is_same_platform = col("old_platform") == col("new_platform")
    old_os = os_version_sort_key("old_os")
    new_os = os_version_sort_key("new_os")
    os_changes = {
        "newer_os": new_os > old_os,
        "same_os": new_os == old_os,
        "older_os": new_os < old_os,
    }
    os_aggs = (
        when(is_same_platform, sum_where(condition, "switches")).alias(name)
        for name, condition in os_changes.items()
    )

    unordered_pair_window = Window.partitionBy(
        "market", least(*platform_cols), greatest(*platform_cols)
    )
    reverse_switches = F.sum("switches").over(unordered_pair_window) - col("switches")
    return (
        switch_counts.dropna(subset=platform_cols)
        .groupBy("market", *platform_cols)
        .agg(F.sum("switches").alias("switches"), *os_aggs)
        .withColumn(
            "net_switches",
            when(is_same_platform, 0).otherwise(col("switches") - reverse_switches),
        )
        .select("market", *platform_cols, "switches", "net_switches", *os_changes)
    )


def platform_os_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net migration between platforms and OS version changes for same-platform switches."""
    return count_platform_switches(read_table(spark, data_dir, PAIRS))
