"""Bridge table mapping each id to the carriers it has used."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, col, count, explode_outer, lit

from idpair.sources.keys import ID_KEY
from idpair.sources.schemas import TELCO
from idpair.sources.tables import read_table


def build_carrier_bridge(telco: DataFrame) -> DataFrame:
    """Return one row per id and carrier, with its profile row count and first and last month.

    An id with no carriers keeps one row with a null carrier, so that it can still be looked up.
    """
    non_null_carriers = array_except(
        "cellular_carriers", array(lit(None).cast("string"))
    )
    carrier_stats = (
        telco.dropna(subset="ifa")
        .withColumn("carrier", explode_outer(non_null_carriers))
        .groupBy("market", "ifa", "carrier")
        .agg(
            count("*").alias("profile_rows"),
            F.min("data_month").alias("first_month"),
            F.max("data_month").alias("last_month"),
        )
    )
    carrier_count = count("carrier").over(Window.partitionBy(*ID_KEY))
    return (
        carrier_stats.withColumn("named", carrier_count)
        .filter(col("carrier").isNotNull() | (col("named") == 0))
        .drop("named")
    )


def id_carrier_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the id-to-carrier bridge table for dashboard filtering without wide-table fan-out."""
    return build_carrier_bridge(read_table(spark, data_dir, TELCO))
