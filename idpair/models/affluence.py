"""Affluence band imputation for ids missing from the affluence source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    element_at,
    lit,
)

from idpair.dimensions.homes import select_primary_homes
from idpair.functions.columns import max_struct
from idpair.functions.geo import geohash_cell
from idpair.functions.ids import normalize_text
from idpair.models.features import (
    get_latest_carrier_sets,
    build_id_features,
    is_held_out,
)
from idpair.models.learners import classify
from idpair.sources.keys import ID_KEY
from idpair.sources.schemas import AFFLUENCE, TELCO
from idpair.sources.tables import read_market_homes, read_tables
from idpair.storage.workspace import materialize

BANDS = ["low", "mid", "high", "ultra_high"]


def impute_bands(telco: DataFrame, affluence: DataFrame, homes: DataFrame) -> DataFrame:
    """Return a ``predicted_band`` for each telco id in one market, from its profile and location.

    The model is trained on the ``known_band`` of the ids that are not ``held_out``.
    """
    latest_band = max_struct("data_month", "landed_at", "final_affluence")[
        "final_affluence"
    ]
    known_bands = (
        affluence.filter(col("final_affluence").isin(BANDS))
        .groupBy(*ID_KEY)
        .agg(latest_band.alias("known_band"))
    )
    location_features = {
        "district": normalize_text(concat("region", lit("/"), "district")),
        "area": normalize_text("area"),
        "cell": normalize_text(geohash_cell("home_geohash6", 5)),
    }
    feature_columns = [
        "age",
        "activity",
        "carrier_set",
        "fastest",
        "slowest",
        *location_features,
    ]
    features_df = materialize(
        build_id_features(telco)
        .join(get_latest_carrier_sets(telco), ID_KEY, "left")
        .join(select_primary_homes(homes), ID_KEY, "left")
        .join(known_bands, ID_KEY, "left")
        .withColumns(location_features)
        .select(
            "ifa", is_held_out("ifa").alias("held_out"), "known_band", *feature_columns
        )
    )
    label = array_position(lit(BANDS), col("known_band")) - 1
    train_df = (
        features_df.filter(~col("held_out"))
        .dropna(subset="known_band")
        .withColumn("label", label)
    )
    predicted_index = array_position("chances", array_max("chances")).cast("int")
    return (
        classify(train_df, features_df, feature_columns, len(BANDS))
        .withColumn("predicted_band", element_at(lit(BANDS), predicted_index))
        .drop(*feature_columns, "chances")
    )


def affluence_imputation(
    spark: SparkSession, data_dir: str, market: str = "MY"
) -> DataFrame:
    """Predict an affluence band for every telco id in a market that has affluence data."""
    tables = read_tables(spark, data_dir, TELCO, AFFLUENCE)
    telco, affluence = (table.filter(col("market") == market) for table in tables)
    return impute_bands(telco, affluence, read_market_homes(spark, data_dir, market))
