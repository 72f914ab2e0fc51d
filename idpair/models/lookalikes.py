"""Lookalike scoring of ids against the members of each lifestage list."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
)

from idpair.functions.columns import sum_where
from idpair.models.features import build_id_features, is_held_out
from idpair.operators.joins import lookup_join
from idpair.sources.keys import ID_KEY
from idpair.sources.schemas import LISTS, TELCO
from idpair.sources.tables import read_tables
from idpair.storage.workspace import materialize

# Attributes that subdivide a group of ids, most predictive first, with their smoothing strength:
# the number of examples at which a group's own rate has the same weight as its parent group's.
REFINEMENTS = {"age": 5, "gender": 200, "fastest": 400}


def score_lookalikes(telco_df: DataFrame, lists_df: DataFrame) -> DataFrame:
    """Return a membership ``score`` for every telco id and each list in its market.

    The score is the list's smoothed membership rate among listed ids that have the same profile
    and are not ``held_out``. The model is count-based, so it fits any number of lists at once.
    """
    lifestages = sort_array(collect_set("lifestage"))
    ids_df = materialize(
        build_id_features(telco_df)
        .join(lists_df.groupBy(*ID_KEY).agg(lifestages.alias("on")), ID_KEY, "left")
        .select(
            struct("market", *REFINEMENTS).alias("profile"),
            "ifa",
            is_held_out("ifa").alias("held_out"),
            "on",
        )
    )
    market_lists_df = lists_df.select("market", "lifestage").distinct()
    scores_df = materialize(_score_profiles(ids_df, market_lists_df))
    is_listed = coalesce(array_contains("on", col("lifestage")), lit(False))
    return lookup_join(ids_df, [scores_df], ["profile"], how="inner").select(
        "profile.market",
        "ifa",
        "lifestage",
        "held_out",
        is_listed.alias("listed"),
        "score",
    )


def _score_profiles(ids_df: DataFrame, market_lists_df: DataFrame) -> DataFrame:
    is_training_example = col("on").isNotNull()
    counts_df = (
        ids_df.groupBy("profile", when(~col("held_out"), col("on")).alias("on"))
        .count()
        .select("*", "profile.*")
        .join(market_lists_df, "market")
        .groupBy("profile", "market", *REFINEMENTS, "lifestage")
        .agg(
            sum_where(is_training_example, "count").alias("examples"),
            sum_where(array_contains("on", col("lifestage")), "count").alias("members"),
        )
    )
    partition_cols = ["market", "lifestage"]
    window = Window.partitionBy(*partition_cols)
    score = (F.sum("members").over(window) + 1) / (F.sum("examples").over(window) + 2)
    for attribute, smoothing in REFINEMENTS.items():
        partition_cols.append(attribute)
        window = Window.partitionBy(*partition_cols)
        num_members, num_examples = (
            F.sum(name).over(window) for name in ("members", "examples")
        )
        score = (num_members + smoothing * score) / (num_examples + smoothing)
    return counts_df.select("profile", "lifestage", score.alias("score"))


def lifestage_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the lifestage lists by scoring how much each id resembles each list's members."""
    return score_lookalikes(*read_tables(spark, data_dir, TELCO, LISTS))
