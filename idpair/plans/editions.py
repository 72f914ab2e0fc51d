"""Diff two editions (snapshots) of a wide table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count_if,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from idpair.operators.joins import semi_join
from idpair.plans.spec import MY_QUARTER
from idpair.plans.wide_table import write_wide_table
from idpair.sources.layouts import TableLayout
from idpair.sources.schemas import check_schema
from idpair.sources.tables import union_by_name
from idpair.storage.files import join_path, require_absent
from idpair.storage.workspace import materialize, resolve_output_folder


def compare_editions(
    spark: SparkSession, earlier_path: str, later_path: str
) -> DataFrame:
    """Return one row per ``old_ifa``, including null, whose rows or duplicate counts changed.

    ``changed_columns`` lists the columns whose distinct values differ for the id, and is null if
    the id is missing from either edition. Raises ``SchemaError`` if the editions have different
    columns or types.
    """
    earlier, later = (spark.read.parquet(path) for path in (earlier_path, later_path))
    check_schema(later, earlier.schema, later_path)
    check_schema(earlier, later.schema, earlier_path)

    count_before = col("_before")
    count_after = col("_after")
    combined = union_by_name(
        df.withColumn("_later", lit(df is later)) for df in (earlier, later)
    )
    row_counts = materialize(
        combined.groupBy(*earlier.columns).agg(
            count_if(~col("_later")).alias("_before"),
            count_if("_later").alias("_after"),
        )
        # Wrap the id in an array to get a null-safe join key.
        .withColumn("_id", array("old_ifa"))
    )
    changed_ids = materialize(
        row_counts.groupBy("_id")
        .agg(
            F.sum(count_before).alias("rows_before"),
            F.sum(count_after).alias("rows_after"),
            F.sum(greatest(count_after - count_before, lit(0))).alias("rows_added"),
            F.sum(greatest(count_before - count_after, lit(0))).alias("rows_removed"),
        )
        .filter(col("rows_added") + col("rows_removed") > 0)
    )
    in_both = (col("rows_before") > 0) & (col("rows_after") > 0)
    string_cols = [col(name).cast("string") for name in earlier.columns]
    column_changes = (
        semi_join(row_counts, changed_ids.filter(in_both), ["_id"])
        .unpivot(["_id", count_before, count_after], string_cols, "column", "value")
        .groupBy("_id", "column", "value")
        .agg((least(F.max(count_before), F.max(count_after)) == 0).alias("one_sided"))
        .filter("one_sided")
        .groupBy("_id")
        .agg(sort_array(collect_set("column")).alias("names"))
    )
    return changed_ids.join(column_changes, "_id", "left").select(
        col("_id")[0].alias("old_ifa"),
        *changed_ids.drop("_id").columns,
        when(in_both, concat_ws(",", "names")).alias("changed_columns"),
    )


def edition_diff(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: str = "2021-04-08 00:00:00",
) -> DataFrame:
    """Write the MY quarter table as of the ``cut`` timestamp and as of now, and return the diff."""
    output_dir = resolve_output_folder(spark, output, "editions")
    earlier_path = join_path(output_dir, "earlier")
    later_path = join_path(output_dir, "later")
    require_absent(spark, earlier_path, later_path)
    write_wide_table(
        TableLayout(spark, data_dir, landed_before=cut), MY_QUARTER, earlier_path
    )
    write_wide_table(TableLayout(spark, data_dir), MY_QUARTER, later_path)
    return compare_editions(spark, earlier_path, later_path)
