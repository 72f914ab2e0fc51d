"""Wide table variants: intermediate results and two much smaller alternatives."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idpair.operators.bags import COPIES_COL, expand_bag, tally
from idpair.operators.flatten import flat_columns
from idpair.plans.inputs import read_inputs, read_pairs
from idpair.plans.spec import MY_QUARTER, WideTableSpec
from idpair.plans.wide_table import (
    select_dashboard_columns,
    build_joined_pair_bag,
    build_wide_bag,
    write_wide_table,
)
from idpair.sources.layouts import TableLayout
from idpair.storage.files import require_absent
from idpair.storage.parquet import write_table
from idpair.storage.workspace import resolve_output_folder


def flat_pairs_by_id(
    spark: SparkSession, data_dir: str, spec: WideTableSpec = MY_QUARTER
) -> DataFrame:
    """Union the monthly pairs, join every device reported for either id, and flatten the result."""
    bag = build_joined_pair_bag(read_pairs(TableLayout(spark, data_dir), spec), spec)
    return expand_bag(bag.select(*flat_columns(spec.month_columns), COPIES_COL))


def pairs_with_sources(
    spark: SparkSession, data_dir: str, spec: WideTableSpec = MY_QUARTER
) -> DataFrame:
    """Return the wide table before carriers are exploded, including audience list names."""
    spec = replace(spec, list_columns=["lifestage"])
    inputs = read_inputs(TableLayout(spark, data_dir), spec).narrowed()
    enriched_bag = build_joined_pair_bag(
        inputs.pairs, spec, list(map(tally, inputs.sources))
    )
    return expand_bag(select_dashboard_columns(enriched_bag, spec))


def wide_table_weighted(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: WideTableSpec = MY_QUARTER,
) -> DataFrame:
    """Write a deduplicated wide table with each row's occurrence count in ``copies``.

    Summing ``copies`` gives the same dashboard metrics as counting rows in the full table. The
    count is a double because it can overflow a 64-bit integer. Each id still has one row per
    combination of its distinct matches.
    """
    inputs = read_inputs(TableLayout(spark, data_dir), spec)
    folder = resolve_output_folder(spark, output, "weighted")
    require_absent(spark, folder)
    bag = build_wide_bag(inputs.narrowed())
    weighted_df = bag.groupBy(*bag.drop(COPIES_COL).columns).agg(
        F.sum(COPIES_COL).alias(COPIES_COL)
    )
    return write_table(weighted_df, folder)


def wide_table_own_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: WideTableSpec = MY_QUARTER,
) -> DataFrame:
    """Write a wide table using only each pair's own devices and each profile's own carriers."""
    spec = replace(spec, own_devices=True, own_carriers=True)
    return write_wide_table(TableLayout(spark, data_dir), spec, output)
