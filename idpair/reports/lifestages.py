"""Vendor affinity and overlap of lifestage audiences."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from idpair.functions.columns import coalesce_zero
from idpair.functions.months import month_index
from idpair.operators.bags import COPIES_COL, tally
from idpair.operators.profiles import select_matching_owners
from idpair.operators.switches import NEW_VENDOR, count_switches
from idpair.sources.keys import (
    ID_MONTH_KEY,
    MARKET_MONTH_KEY,
    OWNER_KEY,
    OWNER_MONTH_KEY,
)
from idpair.sources.schemas import LISTS, PAIRS
from idpair.sources.tables import read_table, read_tables
from idpair.storage.workspace import materialize


def compute_vendor_affinity(
    pairs: DataFrame, lists: DataFrame, lookback_months: int = 2
) -> DataFrame:
    """Compute each vendor's share of an audience's switches and its ratio to the market share.

    Audience membership covers the switch month and the preceding ``lookback_months``. Every switch
    is also counted under a null lifestage, which yields the market shares in the same pass.
    """
    membership = struct(month_index("data_month").alias("month"), "lifestage")
    owner_lists = select_matching_owners(lists, pairs, OWNER_KEY)
    memberships = owner_lists.groupBy(*OWNER_KEY).agg(
        collect_set(membership).alias("entries")
    )
    month = month_index("data_month")
    recent_entries = F.filter(
        "entries", lambda entry: (month - entry.month).between(0, lookback_months)
    )
    market_baseline = array(lit(None).cast("string"))
    audiences = coalesce(
        array_union(recent_entries["lifestage"], market_baseline), market_baseline
    )

    audience_window, vendor_window = (
        Window.partitionBy("market", name) for name in ("lifestage", "new_vendor")
    )
    market_share = F.max(when(col("lifestage").isNull(), col("share"))).over(
        vendor_window
    )
    return (
        count_switches(pairs, OWNER_MONTH_KEY, new_vendor=NEW_VENDOR)
        .dropna(subset="new_vendor")
        .join(memberships, OWNER_KEY, "left")
        .withColumn("lifestage", explode(audiences))
        .groupBy("market", "lifestage", "new_vendor")
        .agg(F.sum("switches").alias("switches"))
        .withColumn("share", col("switches") / F.sum("switches").over(audience_window))
        .withColumn("affinity", col("share") / market_share)
        .dropna(subset="lifestage")
    )


def lifestage_vendor_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lifestage audience's vendor preferences with the overall market."""
    return compute_vendor_affinity(*read_tables(spark, data_dir, PAIRS, LISTS))


def compute_list_overlaps(lists: DataFrame) -> DataFrame:
    """Compute sizes, shared id count and Jaccard index for each list pair per market and month.

    Ids are first counted by the set of lists they belong to. Only these few distinct sets, rather
    than individual ids, are then exploded into list pairs.
    """
    lifestages = collect_set("lifestage")
    per_id = (
        lists.dropna(subset="ifa")
        .groupBy(*ID_MONTH_KEY)
        .agg(sort_array(lifestages).alias("on"))
    )
    membership_counts = materialize(tally(per_id.drop("ifa"))).withColumn(
        "list_a", explode("on")
    )

    intersections = (
        membership_counts.withColumn("list_b", explode("on"))
        .groupBy(*MARKET_MONTH_KEY, "list_a", "list_b")
        .agg(F.sum(COPIES_COL).alias("ids_both"))
    )
    sizes = (
        membership_counts.groupBy(*MARKET_MONTH_KEY, "list_a")
        .agg(F.sum(COPIES_COL).alias("ids"))
        .groupBy(*MARKET_MONTH_KEY)
        .agg(map_from_entries(collect_list(struct("list_a", "ids"))).alias("sizes"))
    )
    shared_count = coalesce_zero("ids_both")
    list_pair_cols = (
        explode("sizes").alias(f"list_{side}", f"ids_{side}") for side in "ab"
    )
    return (
        sizes.select(*MARKET_MONTH_KEY, *list_pair_cols)
        .filter(col("list_a") < col("list_b"))
        .join(intersections, [*MARKET_MONTH_KEY, "list_a", "list_b"], "left")
        .withColumn("ids_both", shared_count)
        .withColumn(
            "jaccard", shared_count / (col("ids_a") + col("ids_b") - shared_count)
        )
    )


def lifestage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overlap between lifestage lists to show where the dashboard double-counts people."""
    return compute_list_overlaps(read_table(spark, data_dir, LISTS))
