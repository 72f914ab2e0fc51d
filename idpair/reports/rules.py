"""Association rules with owner traits as the antecedent and the new vendor as the consequent."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    least,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

from idpair.operators.joins import lookup_join
from idpair.operators.profiles import lifestages_by_month, telco_by_month
from idpair.operators.switches import NEW_VENDOR, OLD_VENDOR, count_switches
from idpair.session import get_parallelism
from idpair.sources.keys import OWNER_MONTH_KEY
from idpair.sources.schemas import LISTS, PAIRS, TELCO
from idpair.sources.tables import read_tables
from idpair.storage.workspace import materialize

MAX_ITEMS = 3

# A rule must cover at least MIN_SUPPORT switches and 1 / SUPPORT_DIVISOR of its market's switches.
MIN_SUPPORT = 5
SUPPORT_DIVISOR = 200

CONSEQUENT_KEY = ["market", "new_vendor"]

# An item is a string such as "grade=2". The old handset contributes at most one item of each kind.
HANDSET_ITEMS = {"vendor": OLD_VENDOR, "grade": "device_old.pricegrade"}

# The owner contributes any number of items of each kind, read from these array columns.
OWNER_ITEMS = {"age": "ages", "carrier": "carriers", "lifestage": "lifestages"}


def build_trait_baskets(
    pairs: DataFrame, telco: DataFrame, lists: DataFrame
) -> DataFrame:
    """Count ``switches`` per market, new vendor, handset items and ``basket`` of owner items."""
    handset_items = {
        kind: _format_item(kind, col(field)) for kind, field in HANDSET_ITEMS.items()
    }
    basket = concat(
        *(_format_items(kind, array_col) for kind, array_col in OWNER_ITEMS.items())
    )
    return _merge_baskets(
        count_switches(pairs, OWNER_MONTH_KEY, new_vendor=NEW_VENDOR, **handset_items)
        .dropna(subset="new_vendor")
        .join(telco_by_month(telco, pairs), OWNER_MONTH_KEY, "left")
        .join(lifestages_by_month(lists, pairs), OWNER_MONTH_KEY, "left")
        .withColumn("basket", sort_array(basket))
    )


def _format_item(kind: str, value: Column) -> Column:
    return concat(lit(f"{kind}="), value)


def _format_items(kind: str, array_col: str) -> Column:
    return coalesce(
        transform(array_col, lambda value: _format_item(kind, value)), array()
    )


def _merge_baskets(baskets: DataFrame) -> DataFrame:
    grouped = baskets.groupBy(*CONSEQUENT_KEY, *HANDSET_ITEMS, "basket")
    return grouped.agg(F.sum("switches").alias("switches"))


def mine_association_rules(baskets: DataFrame) -> DataFrame:
    """Mine frequent rules, with confidence and lift, from ``build_trait_baskets`` output.

    By the Apriori property, each item of a frequent rule forms a frequent rule on its own.
    Infrequent owner items are therefore pruned before a basket's combinations are enumerated,
    which keeps long lists of rare carriers cheap to process.
    """
    baskets = materialize(baskets)
    market_switches = F.sum(F.sum("switches")).over(Window.partitionBy("market"))
    totals = baskets.groupBy(*CONSEQUENT_KEY).agg(
        F.sum("switches").alias("vendor_switches"),
        market_switches.alias("market_switches"),
    )
    single_items = baskets.withColumn("item", explode("basket")).groupBy(
        *CONSEQUENT_KEY, "item"
    )
    frequent_items = materialize(
        _filter_by_support(single_items.agg(F.sum("switches").alias("support")), totals)
        .groupBy("market")
        .agg(collect_set("item").alias("useful"))
    )
    pruned_baskets = lookup_join(baskets, [frequent_items], ["market"]).withColumn(
        "basket", coalesce(sort_array(array_intersect("basket", "useful")), array())
    )
    vendor_share = col("vendor_switches") / col("market_switches")
    return _filter_by_support(_count_rules(pruned_baskets), totals).select(
        "market",
        "items",
        "new_vendor",
        "support",
        "confidence",
        (col("confidence") / vendor_share).alias("lift"),
    )


def _filter_by_support(rules: DataFrame, totals: DataFrame) -> DataFrame:
    support = col("support")
    is_frequent = (support >= MIN_SUPPORT) & (
        support * SUPPORT_DIVISOR >= col("market_switches")
    )
    return rules.join(totals, CONSEQUENT_KEY).filter(is_frequent)


def _count_rules(baskets: DataFrame) -> DataFrame:
    """Compute ``support`` and ``confidence`` for each itemset (``items``) and new vendor.

    Handset items are expanded first and the baskets re-aggregated. The many 3-itemsets of a large
    basket are then enumerated once per new vendor rather than for every kind of old handset.
    """
    for kind in HANDSET_ITEMS:
        baskets = baskets.withColumn(
            kind, explode(array_distinct(array(kind, lit(None))))
        )
    num_partitions = get_parallelism(baskets.sparkSession)
    itemsets = _pick_owner_items(
        _merge_baskets(baskets).repartition(num_partitions, *CONSEQUENT_KEY, "basket")
    )
    item_cols = itemsets.drop(*CONSEQUENT_KEY, "switches").columns
    antecedent_window = Window.partitionBy("market", *item_cols)
    return (
        itemsets.groupBy(*CONSEQUENT_KEY, *item_cols)
        .agg(F.sum("switches").alias("support"))
        .dropna(how="all", subset=item_cols)
        .withColumn(
            "confidence", col("support") / F.sum("support").over(antecedent_window)
        )
        .withColumn("items", array_join(sort_array(array(*item_cols)), "|"))
    )


def _pick_owner_items(baskets: DataFrame) -> DataFrame:
    """Enumerate owner item combinations, up to ``MAX_ITEMS`` per rule including handset items.

    Basket indices are chosen in increasing order; an index past the end yields a null item.
    """
    basket_size = array_size("basket")
    max_owner_items = MAX_ITEMS - sum(
        col(kind).isNotNull().cast("int") for kind in HANDSET_ITEMS
    )
    index, item_cols = lit(-1), []
    for slot in range(MAX_ITEMS):
        start = when(max_owner_items > slot, least(index + 1, basket_size)).otherwise(
            basket_size
        )
        baskets = baskets.withColumn(
            f"at_{slot}", explode(sequence(start, basket_size))
        )
        index = col(f"at_{slot}")
        item_cols.append(get("basket", index).alias(f"item_{slot}"))
    return baskets.select(*CONSEQUENT_KEY, "switches", *HANDSET_ITEMS, *item_cols)


def switch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of owner traits associated with switching to each vendor."""
    return mine_association_rules(
        build_trait_baskets(*read_tables(spark, data_dir, PAIRS, TELCO, LISTS))
    )
