"""Month-over-month distribution drift in telco attributes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
)

from idpair.functions.columns import ColumnOrName, as_column
from idpair.operators.bags import COPIES_COL, tally
from idpair.sources.keys import MARKET_MONTH_KEY
from idpair.sources.schemas import TELCO, TELCO_ATTRIBUTES
from idpair.sources.tables import read_table
from idpair.storage.workspace import materialize

SNAPSHOT_KEY = ["market", "attribute", "data_month"]


def value_counts(telco: DataFrame) -> DataFrame:
    """Count each ``value`` of each ``attribute``, including carriers, per market and month."""
    scalar_counts = tally(telco.select(*MARKET_MONTH_KEY, *TELCO_ATTRIBUTES)).unpivot(
        [*MARKET_MONTH_KEY, COPIES_COL], list(TELCO_ATTRIBUTES), "attribute", "value"
    )
    carrier_counts = tally(
        telco.select(*MARKET_MONTH_KEY, explode("cellular_carriers").alias("value"))
    )
    all_counts = scalar_counts.unionByName(
        carrier_counts.withColumn("attribute", lit("carrier"))
    )
    return all_counts.groupBy(*SNAPSHOT_KEY, "value").agg(
        F.sum(COPIES_COL).alias(COPIES_COL)
    )


def compute_drift(counts: DataFrame) -> DataFrame:
    """Compute the total variation distance between successive months of ``value_counts``.

    Each value's share is emitted for both its own month and the next month with data, so a
    group-by aligns the two months, including null values.
    """
    month_window = Window.partitionBy("market", "attribute").orderBy("data_month")
    monthly_totals = (
        counts.groupBy(*SNAPSHOT_KEY)
        .agg(F.sum(COPIES_COL).alias("total"))
        .withColumn("before", lag("data_month").over(month_window))
        .withColumn("after", lead("data_month").over(month_window))
    )
    share = col(COPIES_COL) / col("total")
    entries = array(
        _drift_entry("data_month", "before", now=share, then=lit(0.0)),
        _drift_entry("after", "data_month", now=lit(0.0), then=share),
    )
    comparison_key = [*SNAPSHOT_KEY, "previous_month"]
    return (
        counts.join(monthly_totals, SNAPSHOT_KEY)
        .select("market", "attribute", "value", inline(entries))
        .dropna(subset=["data_month", "previous_month"])
        .groupBy(*comparison_key, "value")
        .agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
        .groupBy(*comparison_key)
        .agg(
            least(F.sum(F.abs(col("now") - col("then"))) / 2, lit(1.0)).alias(
                "distance"
            ),
            count_if(col("then") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("lost_values"),
        )
    )


def _drift_entry(
    month: ColumnOrName, previous_month: ColumnOrName, now: Column, then: Column
) -> Column:
    return struct(
        as_column(month).alias("data_month"),
        as_column(previous_month).alias("previous_month"),
        now.alias("now"),
        then.alias("then"),
    )


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each telco attribute's drift between months, as a check before unioning them."""
    return compute_drift(materialize(value_counts(read_table(spark, data_dir, TELCO))))
