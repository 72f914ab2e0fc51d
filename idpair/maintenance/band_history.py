"""Conversion of monthly affluence snapshots into validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lag, lead

from idpair.functions.columns import max_struct
from idpair.sources.keys import ID_KEY, ID_MONTH_KEY
from idpair.sources.schemas import AFFLUENCE
from idpair.sources.tables import read_table
from idpair.storage.parquet import write_table
from idpair.storage.workspace import resolve_output_folder


def build_band_periods(affluence: DataFrame) -> DataFrame:
    """Return one row per id and period with the same band; months with no band do not end a period.

    ``valid_to`` is the start of the next period. Snapshots are first deduplicated to the latest
    band by ``landed_at``, so the window functions process one row per id and month.
    """
    latest_band = max_struct("landed_at", "final_affluence")["final_affluence"]
    monthly_bands = (
        affluence.dropna(subset=["ifa", "final_affluence"])
        .groupBy(*ID_MONTH_KEY)
        .agg(latest_band.alias("affluence"))
    )
    id_window = Window.partitionBy(*ID_KEY).orderBy("data_month")
    forward_window = id_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    period_starts = monthly_bands.withColumns(
        {
            "continues": lag("affluence").over(id_window).eqNullSafe(col("affluence")),
            "months_left": count("*").over(forward_window),
        }
    ).filter(~col("continues"))
    return period_starts.select(
        "market",
        "ifa",
        col("data_month").alias("valid_from"),
        lead("data_month").over(id_window).alias("valid_to"),
        "affluence",
        (col("months_left") - lead("months_left", 1, 0).over(id_window)).alias(
            "months_seen"
        ),
    )


def affluence_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of each id's affluence band."""
    periods = build_band_periods(read_table(spark, data_dir, AFFLUENCE))
    return write_table(
        periods, resolve_output_folder(spark, output, "affluence_history")
    )
