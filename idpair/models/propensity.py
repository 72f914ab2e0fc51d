"""Predict the probability that an active id changes handset next month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    isnull,
    last,
    lit,
    when,
)

from idpair.functions.months import month_index
from idpair.models.features import build_id_features
from idpair.models.learners import classify
from idpair.sources.keys import ID_KEY, ID_MONTH_KEY
from idpair.sources.schemas import PAIRS, TELCO
from idpair.sources.tables import read_tables
from idpair.storage.workspace import materialize

FEATURES = ["market", "age", "carriers", "fastest", "activity", "already_replaced"]


def score_propensity(pairs_df: DataFrame, telco_df: DataFrame, month: int) -> DataFrame:
    """Train on the ids active before ``month`` and ``score`` those active in it.

    ``switched`` is the actual outcome in the following month. An example's features use only rows
    up to its own month, so no data from after ``month`` leaks into the scores.
    """
    examples_df = materialize(
        _build_examples(pairs_df, telco_df.filter(col("data_month") <= month), month)
    )
    train_df = examples_df.filter(isnull("ifa")).withColumn(
        "label", col("switched").cast("int")
    )
    scored_df = classify(
        train_df, examples_df.dropna(subset="ifa"), FEATURES, classes=2
    )
    return scored_df.select(
        "market", "ifa", "switched", col("chances")[1].alias("score")
    )


def _build_examples(pairs_df: DataFrame, telco_df: DataFrame, month: int) -> DataFrame:
    """Build one row per id and active month. ``ifa`` is null except in the scoring ``month``."""
    row_month = month_index("data_month")
    switch_months_df = pairs_df.groupBy(col("old_ifa").alias("ifa"), "market").agg(
        collect_set(row_month).alias("given_up")
    )
    running_window = (
        Window.partitionBy(*ID_KEY)
        .orderBy("data_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        build_id_features(telco_df, by=ID_MONTH_KEY)
        .withColumns(
            {
                "age": last("age", ignorenulls=True).over(running_window),
                "carriers": F.max("carriers").over(running_window),
                "fastest": F.max("fastest").over(running_window),
            }
        )
        .join(switch_months_df, ID_KEY, "left")
        .withColumn("already_replaced", when(array_min("given_up") <= row_month, True))
        .select(
            when(col("data_month") == month, col("ifa")).alias("ifa"),
            coalesce(array_contains("given_up", row_month + 1), lit(False)).alias(
                "switched"
            ),
            *FEATURES,
        )
    )


def switch_propensity(
    spark: SparkSession, data_dir: str, month: int = 202105
) -> DataFrame:
    """Score how likely each id active in ``month`` is to change handset the following month."""
    return score_propensity(*read_tables(spark, data_dir, PAIRS, TELCO), month)
