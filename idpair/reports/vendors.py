"""Reports on owners switching between device vendors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from idpair.functions.columns import coalesce_zero, sum_where
from idpair.operators.switches import NEW_VENDOR, OLD_VENDOR, count_switches
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table

OUTCOMES = ("kept", "lost", "gained")


def count_monthly_flows(pairs: DataFrame) -> DataFrame:
    """Count ``switches`` by market, month, old vendor and new vendor."""
    group_cols = ["market", "data_month"]
    return count_switches(
        pairs, group_cols, old_vendor=OLD_VENDOR, new_vendor=NEW_VENDOR
    )


def with_flow_shares(flows: DataFrame) -> DataFrame:
    """Add each flow's share of the monthly switches from its old vendor and to its new vendor."""
    for side in ("old", "new"):
        vendor_month_window = Window.partitionBy(
            "market", "data_month", f"{side}_vendor"
        )
        share = col("switches") / F.sum("switches").over(vendor_month_window)
        flows = flows.withColumn(f"share_of_{side}", share)
    return flows


def vendor_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the owners who switched between each pair of vendors, by market and month."""
    return with_flow_shares(count_monthly_flows(read_table(spark, data_dir, PAIRS)))


def explode_vendor_outcomes(switches: DataFrame) -> DataFrame:
    """Explode each switch into one row per distinct ``vendor``, with that vendor's ``outcome``.

    Switches with a null old or new vendor are dropped.
    """
    old = col("old_vendor")
    new = col("new_vendor")
    outcome = (
        when(old == new, "kept").when(col("vendor") == old, "lost").otherwise("gained")
    )
    return (
        switches.dropna(subset=["old_vendor", "new_vendor"])
        .withColumn("vendor", explode(array_distinct(array(old, new))))
        .withColumn("outcome", outcome)
    )


def outcome_totals(amount: Column) -> list[Column]:
    """Return expressions that sum ``amount`` for each outcome of ``explode_vendor_outcomes``."""
    return [sum_where(col("outcome") == name, amount).alias(name) for name in OUTCOMES]


def compute_gains_and_losses(flows: DataFrame) -> DataFrame:
    """Compute each vendor's gains and losses for every month in its market, zero-filling gaps."""
    monthly_totals = (
        explode_vendor_outcomes(flows)
        .groupBy("market", "vendor", "data_month")
        .agg(struct(*outcome_totals(col("switches"))).alias("balance"))
    )
    calendar = monthly_totals.groupBy("market").agg(
        collect_set("data_month").alias("months")
    )
    balance_by_month = map_from_entries(collect_list(struct("data_month", "balance")))
    balance = try_element_at("by_month", col("data_month"))
    running_window = Window.partitionBy("market", "vendor").orderBy("data_month")
    return (
        monthly_totals.groupBy("market", "vendor")
        .agg(balance_by_month.alias("by_month"))
        .join(calendar, "market")
        .withColumn("data_month", explode("months"))
        .withColumns({name: coalesce_zero(balance[name]) for name in OUTCOMES})
        .withColumn("loyalty", try_divide("kept", col("kept") + col("lost")))
        .withColumn(
            "running_net", F.sum(col("gained") - col("lost")).over(running_window)
        )
        .drop("by_month", "months")
    )


def vendor_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's kept, lost and gained owners, with loyalty and cumulative net gain."""
    return compute_gains_and_losses(
        count_monthly_flows(read_table(spark, data_dir, PAIRS))
    )
