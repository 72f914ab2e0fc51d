"""Stratified sampling of switches so that every vendor is represented."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, least, lit, row_number, struct, to_json, xxhash64

from idpair.operators.switches import NEW_VENDOR, switches
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table


def stratified_sample(pairs: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` switches per market, month and new vendor, with sampling weights.

    The rows with the lowest content hashes are selected, so the sample depends only on the data
    and the ``seed``. Each task applies the per-stratum limit before the shuffle, so a large
    stratum is never gathered in full.
    """
    switch_rows = switches(pairs)
    stratum = struct("market", "data_month", col(NEW_VENDOR).alias("new_vendor"))
    row_hash = xxhash64(lit(seed), to_json(struct(*switch_rows.columns)))
    candidates = switch_rows.select(
        stratum.alias("stratum"), row_hash.alias("ticket"), "old_ifa", "new_ifa"
    )

    stratum_window = Window.partitionBy("stratum").orderBy(
        "ticket", "old_ifa", "new_ifa"
    )
    weight = col("count") / least("count", lit(size))
    return (
        candidates.withColumn("draw", row_number().over(stratum_window))
        .filter(col("draw") <= size)
        .join(candidates.groupBy("stratum").count(), "stratum")
        .select("stratum.*", "draw", "old_ifa", "new_ifa", weight.alias("weight"))
    )


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted stratified sample for the dashboard that includes low-volume vendors."""
    return stratified_sample(read_table(spark, data_dir, PAIRS))
