"""Predict the price of an owner's next handset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, log

from idpair.functions.devices import usable_price
from idpair.functions.ids import is_tracked, normalize_text
from idpair.models.features import log_bucket
from idpair.models.learners import regress
from idpair.operators.switches import OLD_VENDOR, switches
from idpair.plans.point_in_time import join_point_in_time_attributes
from idpair.sources.keys import LINK_KEY
from idpair.sources.schemas import AFFLUENCE, PAIRS, TELCO
from idpair.sources.tables import read_tables
from idpair.storage.workspace import materialize

OWNER_FEATURES = ["age_cat", "connection_type", "affluence"]
FEATURES = ["market", "vendor", "grade", "price_band", *OWNER_FEATURES]


def predict_prices(
    pairs_df: DataFrame, telco_df: DataFrame, affluence_df: DataFrame, month: int
) -> DataFrame:
    """Train on the priced switches before ``month`` and predict the price of those in it.

    Log price is regressed on the old handset's features and the owner's point-in-time attributes.
    The old price is bucketed so that placeholder prices cannot distort the fit.
    """
    purchases_df = materialize(
        switches(pairs_df.filter(col("data_month") <= month))
        .select(
            *LINK_KEY,
            "data_month",
            usable_price("device_new.price").alias("new_price"),
            normalize_text(OLD_VENDOR).alias("vendor"),
            col("device_old.pricegrade").alias("grade"),
            log_bucket(usable_price("device_old.price"), bands_per_doubling=2).alias(
                "price_band"
            ),
        )
        .dropna(subset="new_price")
    )
    source_dfs = (df.filter(is_tracked("ifa")) for df in (telco_df, affluence_df))
    normalized_cols = {name: normalize_text(name) for name in OWNER_FEATURES}
    examples_df = materialize(
        join_point_in_time_attributes(purchases_df, *source_dfs).withColumns(
            normalized_cols
        )
    )
    predictions_df = regress(
        examples_df.filter(col("data_month") < month).withColumn(
            "label", log("new_price")
        ),
        examples_df.filter(col("data_month") == month),
        FEATURES,
    )
    return predictions_df.select(
        "market",
        "old_ifa",
        "new_ifa",
        "new_price",
        exp("prediction").alias("predicted_price"),
    )


def new_price_model(
    spark: SparkSession, data_dir: str, month: int = 202106
) -> DataFrame:
    """Predict the new handset's price for each owner who switches in ``month``."""
    return predict_prices(*read_tables(spark, data_dir, PAIRS, TELCO, AFFLUENCE), month)
