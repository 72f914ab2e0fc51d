"""Handset switch metrics by carrier."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    array_size,
    array_union,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from idpair.functions.ids import is_tracked
from idpair.operators.bags import COPIES_COL, tally
from idpair.operators.joins import lookup_join, semi_join
from idpair.operators.profiles import telco_by_month, explode_carriers
from idpair.operators.switches import (
    NEW_VENDOR,
    count_switches,
    get_switched_ids,
    switches,
)
from idpair.reports.vendors import outcome_totals
from idpair.sources.keys import (
    ID_KEY,
    ID_MONTH_KEY,
    LINK_KEY,
    MARKET_MONTH_KEY,
    OWNER_MONTH_KEY,
)
from idpair.sources.schemas import PAIRS, TELCO
from idpair.sources.tables import read_tables


def compute_vendor_mix(pairs: DataFrame, telco: DataFrame) -> DataFrame:
    """Count switches by carrier and new vendor, both raw and split across the owner's carriers."""
    weight = col("switches") / greatest(array_size("carriers"), lit(1))
    carrier_total = F.sum("weighted_switches").over(
        Window.partitionBy("market", "carrier")
    )
    return (
        count_switches(pairs, OWNER_MONTH_KEY, new_vendor=NEW_VENDOR)
        .join(telco_by_month(telco, pairs), OWNER_MONTH_KEY, "left")
        .withColumn("carrier", explode_outer("carriers"))
        .groupBy("market", "carrier", "new_vendor")
        .agg(
            F.sum("switches").alias("switches"),
            F.sum(weight).alias("weighted_switches"),
        )
        .withColumn("share_of_carrier", col("weighted_switches") / carrier_total)
    )


def carrier_vendor_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which vendors each carrier's users switch to, weighted to avoid double counting."""
    return compute_vendor_mix(*read_tables(spark, data_dir, PAIRS, TELCO))


def compute_carrier_churn(pairs: DataFrame, telco: DataFrame) -> DataFrame:
    """Compute carrier churn across handset switches.

    Compares the old id's latest carriers in or before the switch month with the new id's earliest
    in or after it. Switches are aggregated by the two carrier arrays before those are exploded.
    """
    carriers_by_id = _get_carriers_before_and_after(pairs, telco)
    switches_df = switches(pairs).select(*LINK_KEY, "data_month")
    for id_col, carriers_col in (("old_ifa", "before"), ("new_ifa", "after")):
        join_key = [id_col, *MARKET_MONTH_KEY]
        lookup_df = carriers_by_id.withColumnRenamed("ifa", id_col).select(
            *join_key, carriers_col
        )
        switches_df = lookup_join(
            switches_df, [lookup_df], join_key, how="inner", keys_from=pairs
        )

    used_before, used_after = (
        array_contains(name, col("carrier")) for name in ("before", "after")
    )
    return (
        tally(switches_df.select("market", "before", "after"))
        .filter(least(array_size("before"), array_size("after")) > 0)
        .withColumn("carrier", explode(array_union("before", "after")))
        .withColumn(
            "outcome",
            when(used_before & used_after, "kept")
            .when(used_before, "lost")
            .otherwise("gained"),
        )
        .groupBy("market", "carrier")
        .agg(*outcome_totals(col(COPIES_COL)))
        .withColumn("churn_rate", try_divide("lost", col("kept") + col("lost")))
    )


def _get_carriers_before_and_after(pairs: DataFrame, telco: DataFrame) -> DataFrame:
    """Return the ``before`` and ``after`` carriers, possibly empty, for each pair id and month.

    Each id's history, with one entry per month and carrier, is built once and used for both sides.
    """
    pair_ids = pairs.withColumn("ifa", explode(array("old_ifa", "new_ifa")))
    histories = (
        explode_carriers(semi_join(telco.filter(is_tracked("ifa")), pair_ids, ID_KEY))
        .dropna(subset="carrier")
        .groupBy(*ID_KEY)
        .agg(sort_array(collect_set(struct("data_month", "carrier"))).alias("history"))
    )
    pair_month = col("data_month")
    before_month = array_max(
        F.filter("history.data_month", lambda month: month <= pair_month)
    )
    after_month = array_min(
        F.filter("history.data_month", lambda month: month >= pair_month)
    )
    return (
        pair_ids.select(*ID_MONTH_KEY)
        .distinct()
        .join(histories, ID_KEY)
        .withColumns({"last": before_month, "first": after_month})
        .withColumns(
            {"before": _carriers_in_month("last"), "after": _carriers_in_month("first")}
        )
    )


def _carriers_in_month(month_col: str) -> Column:
    return F.filter("history", lambda entry: entry.data_month == col(month_col))[
        "carrier"
    ]


def carrier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users each carrier retains, loses and gains when they switch handsets."""
    return compute_carrier_churn(*read_tables(spark, data_dir, PAIRS, TELCO))


def compute_switch_rates(pairs: DataFrame, telco: DataFrame) -> DataFrame:
    """Compute each carrier's monthly handset switch rate alongside the market-wide rate.

    Every id is also counted under a null carrier, which gives the market rate in the same pass.
    """
    # Safe to broadcast at any scale: one row per month for each of the two markets.
    months_with_pairs = broadcast(pairs.select(*MARKET_MONTH_KEY).distinct())
    users = (
        explode_carriers(
            telco.dropna(subset="ifa").join(
                months_with_pairs, MARKET_MONTH_KEY, "left_semi"
            )
        )
        .groupBy(*ID_MONTH_KEY)
        .agg(collect_set("carrier").alias("carriers"))
    )
    market_rate = F.max(when(col("carrier").isNull(), col("switch_rate")))
    return (
        users.join(get_switched_ids(pairs, ID_MONTH_KEY), ID_MONTH_KEY, "left")
        .withColumn(
            "carrier", explode(array_append("carriers", lit(None).cast("string")))
        )
        .groupBy(*MARKET_MONTH_KEY, "carrier")
        .agg(count("*").alias("base_ids"), count("switched").alias("switched_ids"))
        .withColumn("switch_rate", col("switched_ids") / col("base_ids"))
        .withColumn(
            "market_rate", market_rate.over(Window.partitionBy(*MARKET_MONTH_KEY))
        )
        .dropna(subset="carrier")
    )


def carrier_switch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the handset switch rate of each carrier's monthly users against the market rate."""
    return compute_switch_rates(*read_tables(spark, data_dir, PAIRS, TELCO))
