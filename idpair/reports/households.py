"""Handset switches within households."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count_if, explode, lit, when

from idpair.functions.columns import max_struct, coalesce_zero, sum_where
from idpair.operators.joins import lookup_join, semi_join
from idpair.operators.profiles import explode_household_members
from idpair.operators.switches import NEW_NAME, NEW_VENDOR, OLD_NAME, count_switches
from idpair.sources.keys import HOUSEHOLD_KEY, OWNER_KEY, OWNER_MONTH_KEY
from idpair.sources.schemas import HOUSEHOLDS, PAIRS
from idpair.sources.tables import read_tables, union_allow_missing
from idpair.storage.workspace import materialize

TOTAL_COLUMNS = ("member_ids", "switches", "new_vendors", "handed_down")


def compute_household_totals(pairs: DataFrame, households: DataFrame) -> DataFrame:
    """Count members, switches, distinct new vendors and handed-down handsets per household."""
    members = explode_household_members(households)
    member_pairs = semi_join(pairs, members, OWNER_KEY)
    switch_counts = materialize(
        count_switches(
            member_pairs,
            OWNER_MONTH_KEY,
            old=OLD_NAME,
            new=NEW_NAME,
            new_vendor=NEW_VENDOR,
        )
    )
    per_member = switch_counts.groupBy(*OWNER_KEY).agg(
        F.sum("switches").alias("switches"), collect_set("new_vendor").alias("vendors")
    )
    members = materialize(
        lookup_join(members.distinct(), [per_member], OWNER_KEY, keys_from=members)
    )
    vendors = members.select(
        *HOUSEHOLD_KEY, explode("vendors").alias("vendor")
    ).distinct()
    partial_counts = [
        households.select(*HOUSEHOLD_KEY).dropna(),
        members.select(*HOUSEHOLD_KEY, lit(1).alias("member_ids"), "switches"),
        vendors.select(*HOUSEHOLD_KEY, lit(1).alias("new_vendors")),
        _count_hand_downs(
            _find_hand_down_candidates(
                members.dropna(subset="switches"), _build_model_events(switch_counts)
            )
        ),
    ]
    return (
        union_allow_missing(partial_counts)
        .groupBy("market", "household_id")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in TOTAL_COLUMNS))
    )


def _find_hand_down_candidates(members: DataFrame, events: DataFrame) -> DataFrame:
    """Return the member ``events`` in each household that could be part of a hand-down.

    A hand-down involves two members, so the member with the most switches is joined only on models
    that also appear in another member's events. This limits join fan-out for ids that belong to
    many households.
    """
    top_switchers = members.groupBy(*HOUSEHOLD_KEY).agg(
        max_struct("switches", "old_ifa")["old_ifa"].alias("busiest")
    )
    with_top_switcher = lookup_join(
        members.select(*OWNER_KEY, "household_id"), [top_switchers], HOUSEHOLD_KEY
    )
    other_members = with_top_switcher.filter(col("old_ifa") != col("busiest"))
    other_events = materialize(
        lookup_join(other_members, [events], OWNER_KEY, "inner", keys_from=members)
    )
    candidate_models = other_events.select(
        *HOUSEHOLD_KEY, col("busiest").alias("old_ifa"), "model"
    )
    join_key = [*OWNER_KEY, "model"]
    top_switcher_events = lookup_join(
        candidate_models.distinct(),
        [events],
        join_key,
        "inner",
        keys_from=candidate_models,
    )
    return other_events.drop("busiest").unionByName(top_switcher_events)


def _count_hand_downs(events: DataFrame) -> DataFrame:
    """Count switches to a model that another member has replaced, per household, model and month.

    A running count of members who have replaced the model avoids a self-join on switches. A
    hand-down requires at least one such member, or two if the recipient is among them.
    """
    monthly = events.groupBy(*HOUSEHOLD_KEY, "model", "data_month").agg(
        count_if(col("gives") & (col("times_given") == 1)).alias("new_givers"),
        sum_where(col("times_given") == 0, "taken").alias("taken_by_others"),
        F.sum("taken").alias("taken"),
    )
    running_window = Window.partitionBy(*HOUSEHOLD_KEY, "model").orderBy("data_month")
    givers = col("givers")
    hand_downs = when(givers == 1, col("taken_by_others")).when(
        givers > 1, col("taken")
    )
    return monthly.withColumn(
        "givers", F.sum("new_givers").over(running_window)
    ).select(*HOUSEHOLD_KEY, hand_downs.alias("handed_down"))


def _build_model_events(switch_counts: DataFrame) -> DataFrame:
    """Build replacement and acquisition events per id, model and month.

    ``gives`` flags a replacement, ``times_given`` is the running count of months with a
    replacement, and ``taken`` counts acquisitions.
    """
    running_window = Window.partitionBy(*OWNER_KEY, "model").orderBy("data_month")
    is_old = col("model") == col("old")
    return (
        switch_counts.dropna(subset="old")
        .withColumn("model", explode(array("old", "new")))
        .dropna(subset="model")
        .groupBy(*OWNER_MONTH_KEY, "model")
        .agg(
            F.max(is_old).alias("gives"), sum_where(~is_old, "switches").alias("taken")
        )
        .withColumn("times_given", count_if("gives").over(running_window))
    )


def household_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize handset switches per household, including inferred hand-downs."""
    return compute_household_totals(*read_tables(spark, data_dir, PAIRS, HOUSEHOLDS))
