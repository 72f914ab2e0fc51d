"""Predict the vendors that an owner is most likely to choose next."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    row_number,
    struct,
    when,
)

from idpair.functions.ids import normalize_text
from idpair.operators.joins import lookup_join
from idpair.operators.switches import NEW_VENDOR, OLD_VENDOR, switches
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table, union_by_name
from idpair.storage.workspace import materialize

TOP_K = 3

# The attributes that define each segment of similar historical owners, mapped to the weight of
# that segment's vote.
SEGMENT_WEIGHTS = {
    ("market", "vendor", "grade"): 2.0,
    ("market", "vendor"): 1.0,
    ("vendor",): 2.0,
    ("market", "grade"): 1.0,
    ("market",): 0.2,
}

# The segment size at which a vote is shrunk to half of its full weight.
SHRINKAGE_STRENGTH = 20


def predict_vendors(pairs_df: DataFrame, month: int) -> DataFrame:
    """Train on the switches before ``month`` and predict the new vendor of each switch in it.

    The model is a mixture of vendor frequencies in progressively broader owner segments, so it is
    fitted by counting. Predictions are computed once per owner profile and then joined to the rows.
    """
    owner_profile = struct(
        "market",
        normalize_text(OLD_VENDOR).alias("vendor"),
        col("device_old.pricegrade").alias("grade"),
    )
    switches_df = (
        switches(pairs_df)
        .withColumns({"old_vendor": col(OLD_VENDOR), "new_vendor": col(NEW_VENDOR)})
        .withColumn("owner", owner_profile)
        .dropna(subset="new_vendor")
    )
    train_df = switches_df.filter(col("data_month") < month)
    counts_df = materialize(train_df.groupBy("owner", "new_vendor").count())
    scoring_df = switches_df.filter(col("data_month") == month)
    predictions_df = materialize(
        _rank_vendor_predictions(scoring_df.select("owner").distinct(), counts_df)
    )
    return lookup_join(scoring_df, [predictions_df], ["owner"]).select(
        "market",
        "old_ifa",
        "new_ifa",
        "old_vendor",
        "new_vendor",
        *predictions_df.drop("owner").columns,
    )


def _rank_vendor_predictions(profiles_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return the top vendors per owner profile, filling gaps with the most popular ones overall."""
    vendor_totals_df = counts_df.groupBy("new_vendor").agg(
        F.sum("count").alias("chosen")
    )
    top_vendors_df = vendor_totals_df.orderBy(desc("chosen"), "new_vendor").limit(TOP_K)
    fallback = top_vendors_df.agg(collect_list(struct("new_vendor", "chosen"))).scalar()
    votes_df = union_by_name(
        _compute_vendor_votes(profiles_df, counts_df, segment_cols, weight)
        for segment_cols, weight in SEGMENT_WEIGHTS.items()
    )
    fallback_df = profiles_df.withColumn("fallback", fallback).select(
        "owner", inline("fallback")
    )

    rank_window = Window.partitionBy("owner").orderBy(
        desc("votes"), desc("chosen"), "new_vendor"
    )
    return (
        votes_df.unionByName(fallback_df, allowMissingColumns=True)
        .groupBy("owner", "new_vendor")
        .agg(F.sum("vote").alias("votes"), F.max("chosen").alias("chosen"))
        .withColumn("place", row_number().over(rank_window))
        .groupBy("owner")
        .agg(
            *(
                F.max(when(col("place") == rank, col("new_vendor"))).alias(
                    f"guess_{rank}"
                )
                for rank in range(1, TOP_K + 1)
            )
        )
    )


def _compute_vendor_votes(
    profiles_df: DataFrame,
    counts_df: DataFrame,
    segment_cols: Sequence[str],
    weight: float,
) -> DataFrame:
    """Compute a segment's weighted vote per vendor, as a decimal so sums are order-independent."""
    segment_key = struct(*(f"owner.{name}" for name in segment_cols)).alias("group")
    segment_size = F.sum("count").over(Window.partitionBy("group"))
    vote = (weight * col("count") / (segment_size + SHRINKAGE_STRENGTH)).cast(
        "decimal(18,15)"
    )
    segment_counts_df = counts_df.groupBy(segment_key, "new_vendor").agg(
        F.sum("count").alias("count")
    )
    votes_df = segment_counts_df.select("group", "new_vendor", vote.alias("vote"))
    return (
        profiles_df.select("owner", segment_key).join(votes_df, "group").drop("group")
    )


def next_vendor_model(
    spark: SparkSession, data_dir: str, month: int = 202106
) -> DataFrame:
    """Predict the three most likely vendors for each owner who switches in ``month``."""
    return predict_vendors(read_table(spark, data_dir, PAIRS), month)
