"""Build a wide table, quarantining the few ids with excessive join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idpair.operators.bags import expand_bag
from idpair.plans.forecast import BUILD_COLUMNS, count_matches, summarize_sizes
from idpair.plans.inputs import read_inputs
from idpair.plans.spec import MY_QUARTER, WideTableSpec
from idpair.plans.wide_table import build_wide_bag, check_row_limit
from idpair.sources.layouts import Layout, TableLayout
from idpair.storage.files import join_path, require_absent
from idpair.storage.parquet import write_table
from idpair.storage.workspace import materialize, resolve_output_folder


def write_guarded_table(
    layout: Layout, spec: WideTableSpec, limit: int, folder: str
) -> DataFrame:
    """Write and return the wide table for ids with at most ``limit`` output rows.

    Ids over the limit are detected from match counts alone and written to ``<folder>/set_aside``
    with their size estimates. All other rows, including those with a null old id, are written to
    ``<folder>/kept`` exactly as they would appear in the full table.
    """
    inputs = read_inputs(layout, spec)
    retained_folder = join_path(folder, "kept")
    quarantine_folder = join_path(folder, "set_aside")
    require_absent(layout.spark, retained_folder, quarantine_folder)

    inputs = inputs.narrowed()
    match_counts = materialize(count_matches(inputs))
    exceeds_limit = col("old_ifa").isNotNull() & (col("output_rows") > limit)
    total_rows = check_row_limit(
        summarize_sizes(match_counts.filter(~exceeds_limit)), spec
    )
    quarantined_df = write_table(
        match_counts.filter(exceeds_limit).drop(*BUILD_COLUMNS), quarantine_folder
    )
    retained_bag = build_wide_bag(
        inputs, match_counts, without=quarantined_df.select("old_ifa")
    )
    return write_table(expand_bag(retained_bag, total_rows), retained_folder)


def wide_table_size_guard(
    spark: SparkSession, data_dir: str, output: str | None = None, limit: int = 1000
) -> DataFrame:
    """Write the three-month MY table, quarantining and reporting ids over the row limit."""
    folder = resolve_output_folder(spark, output, "guarded")
    return write_guarded_table(TableLayout(spark, data_dir), MY_QUARTER, limit, folder)
