"""Cluster neighbourhoods by the price grades of the handsets that their residents buy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from idpair.functions.columns import sum_where
from idpair.functions.geo import geohash_cell
from idpair.operators.joins import lookup_join
from idpair.operators.profiles import select_owners, select_matching_owners
from idpair.operators.switches import count_switches
from idpair.sources.keys import OWNER_KEY
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_homes, read_table
from idpair.storage.workspace import materialize

GRADES = ("1", "2", "3", "4")
SHARE_COLUMNS = [f"share_{grade}" for grade in GRADES]


def compute_grade_shares(pairs_df: DataFrame, homes_df: DataFrame) -> DataFrame:
    """Return the number of ``switches`` and the share of each new price grade per home cell."""
    grade = col("grade")
    counts_df = count_switches(
        pairs_df, OWNER_KEY, grade="device_new.pricegrade"
    ).filter(grade.isin(*GRADES))
    cell = geohash_cell("home_geohash").alias("home_geohash6")
    cells_df = (
        select_matching_owners(homes_df, pairs_df, OWNER_KEY)
        .select(*OWNER_KEY, cell)
        .dropna()
        .distinct()
    )
    total = F.sum("switches")
    return (
        lookup_join(
            cells_df,
            [counts_df],
            OWNER_KEY,
            how="inner",
            keys_from=select_owners(homes_df),
        )
        .groupBy("market", "home_geohash6")
        .agg(
            total.alias("switches"),
            *(
                (sum_where(grade == value, "switches") / total).alias(name)
                for value, name in zip(GRADES, SHARE_COLUMNS)
            ),
        )
    )


def with_segments(
    areas_df: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a k-means ``segment`` column to the output of ``compute_grade_shares``.

    Uses the lowest-cost model from ``num_runs`` random initializations. Areas with identical shares
    are aggregated into one weighted point for fitting.
    """
    areas_df = materialize(areas_df)
    points_df = materialize(areas_df.groupBy(*SHARE_COLUMNS).count())
    if points_df.count() < 2:
        # Spark's k-means fails unless it finds at least two cluster centres.
        return areas_df.withColumn("segment", lit(0))
    features = array_to_vector(array(*SHARE_COLUMNS))
    kmeans = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", tol=1e-3
    )
    train_df = points_df.withColumn("features", features)
    models = (kmeans.setSeed(seed).fit(train_df) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(areas_df.withColumn("features", features)).drop(
        "features"
    )


def area_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbourhoods into five segments by the price grades of their new handsets."""
    areas_df = compute_grade_shares(
        read_table(spark, data_dir, PAIRS), read_homes(spark, data_dir)
    )
    return with_segments(areas_df)
