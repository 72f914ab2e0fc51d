"""Build the dashboard's wide table: id pairs enriched with all attributes of the old id.

The dashboard counts rows, so duplicates are intentional and the output is not deduplicated. Each
pair is joined to every device reported for either of its ids and every source row for its old id,
across all of the table's months. Each joined row is then repeated for every carrier on every row
of that id, so an id's row count grows quadratically with its matches. The build operates on bags
(distinct rows with counts) and only expands the duplicates at write time.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, explode_outer

from idpair.operators import joins
from idpair.operators.bags import COPIES_COL, join_bags, expand_bag, tally
from idpair.operators.flatten import NESTED_COLUMNS, count_devices_by_id, flat_columns
from idpair.plans.forecast import SizeEstimate, count_matches, summarize_sizes
from idpair.plans.inputs import CARRIERS_COL, WideInputs, read_inputs
from idpair.plans.spec import MY_MONTH, MY_QUARTER, TH_QUARTER, WideTableSpec
from idpair.sources.layouts import Layout, TableLayout
from idpair.storage.files import require_absent
from idpair.storage.parquet import write_table
from idpair.storage.workspace import materialize, resolve_output_folder

# Fail fast if the estimated row count exceeds this limit.
MAX_ROWS = 1e14


class TableTooLargeError(ValueError):
    """Raised when a wide table would have too many rows to write."""


def build_joined_pair_bag(
    pairs: DataFrame,
    spec: WideTableSpec,
    source_bags: Sequence[DataFrame] = (),
    without: DataFrame | None = None,
    sizes: SizeEstimate = SizeEstimate(),
) -> DataFrame:
    """Join pairs to their device records, and to ``source_bags`` on the old id.

    Pairs whose ``old_ifa`` is in ``without`` are excluded, but their new devices can still match
    other pairs. The new side is joined first so that all other joins share one shuffle on the old
    id. Skew detection evaluates the bags a second time, so a join only runs it when ``sizes``
    cannot rule out a hot key.
    """
    month_cols = spec.month_columns
    selected_pairs = pairs.select(
        [*NESTED_COLUMNS, *month_cols] if spec.own_devices else ["old_ifa", "new_ifa"]
    )
    if without is not None:
        selected_pairs = materialize(
            joins.anti_join(selected_pairs, without, ["old_ifa"])
        )

    bag = tally(selected_pairs)
    if not spec.own_devices:
        new_devices = count_devices_by_id(pairs, "new")
        bag = join_bags(
            bag,
            [new_devices],
            "new_ifa",
            _is_skew_free(sizes.per_new_id),
            sizes.without_new_id,
        )
        source_bags = [
            count_devices_by_id(pairs, "old", carry=month_cols),
            *source_bags,
        ]
    return join_bags(
        bag,
        source_bags,
        "old_ifa",
        _is_skew_free(sizes.per_old_id),
        sizes.without_old_id,
    )


def build_wide_bag(
    inputs: WideInputs,
    match_counts: DataFrame | None = None,
    without: DataFrame | None = None,
    sizes: SizeEstimate | None = None,
) -> DataFrame:
    """Build the wide table as a bag with ``copies``, excluding any ``old_ifa`` in ``without``.

    The inputs are read several times, so they should be ``narrowed``. If already available, pass
    the materialized ``count_matches`` result as ``match_counts`` and its ``summarize_sizes``
    result as ``sizes``.
    """
    if inputs.spec.own_carriers:
        telco = inputs.telco.withColumn(CARRIERS_COL, explode_outer(CARRIERS_COL))
        carrier_bags = []
    else:
        # Weight each id's carriers by the number of joined rows each of its profiles appears in.
        match_counts = (
            materialize(count_matches(inputs)) if match_counts is None else match_counts
        )
        telco = inputs.telco.drop(CARRIERS_COL)
        carrier_bags = [
            tally(
                inputs.telco.select(
                    "old_ifa", explode(CARRIERS_COL).alias(CARRIERS_COL)
                )
            ),
            match_counts.select("old_ifa", col("pool_copies").alias(COPIES_COL)),
        ]
    source_bags = [*map(tally, [telco, *inputs.others]), *carrier_bags]
    if sizes is None:
        sizes = (
            SizeEstimate() if match_counts is None else summarize_sizes(match_counts)
        )
    joined_bag = build_joined_pair_bag(
        inputs.pairs, inputs.spec, source_bags, without, sizes
    )
    return select_dashboard_columns(joined_bag, inputs.spec)


def _is_skew_free(max_rows_per_id: float) -> bool:
    """Return whether the upper bound on rows per id rules out hot keys."""
    return max_rows_per_id < joins.HEAVY_ROWS


def build_wide_table(inputs: WideInputs) -> DataFrame:
    """Build the full wide table, failing before the joins if it would be too large to write."""
    # Materialize the pairs: every step reads them, and the source is either mixed with other
    # markets and months or spread across many folders.
    pairs = materialize(
        inputs.pairs.select(*NESTED_COLUMNS, *inputs.spec.month_columns)
    )
    inputs = replace(inputs, pairs=pairs).narrowed()
    match_counts = materialize(count_matches(inputs))
    sizes = summarize_sizes(match_counts)
    total_rows = check_row_limit(sizes, inputs.spec)
    return expand_bag(build_wide_bag(inputs, match_counts, sizes=sizes), total_rows)


def check_row_limit(sizes: SizeEstimate, spec: WideTableSpec) -> float:
    """Return the estimated row count; raise ``TableTooLargeError`` if it exceeds ``MAX_ROWS``."""
    total_rows = sizes.output_rows
    if total_rows > MAX_ROWS:
        raise TableTooLargeError(
            f"{spec.name} would have {total_rows:.3g} rows: set the heaviest ids aside with"
            " wide_table_size_guard, or store counts with wide_table_weighted"
        )
    return total_rows


def select_dashboard_columns(df: DataFrame, spec: WideTableSpec) -> DataFrame:
    """Flatten the device structs, which stay nested during the joins, and put carriers last."""
    extra_cols = df.drop(*NESTED_COLUMNS, *spec.month_columns, CARRIERS_COL).columns
    return df.select(*flat_columns(spec.month_columns), *extra_cols, CARRIERS_COL)


def write_wide_table(
    layout: Layout, spec: WideTableSpec, folder: str | None = None
) -> DataFrame:
    """Build a wide table, write it to a new folder and return the written rows.

    Fails before making any changes if the folder exists or a source has an invalid schema.
    """
    inputs = read_inputs(layout, spec)
    folder = resolve_output_folder(layout.spark, folder, spec.name)
    require_absent(layout.spark, folder)
    return write_table(build_wide_table(inputs), folder)


def wide_table_my_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    market: str = MY_MONTH.market,
    months: Sequence[int] = MY_MONTH.months,
) -> DataFrame:
    """Write the one-month wide table, with affluence and without a month index."""
    spec = replace(MY_MONTH, market=market, months=months)
    return write_wide_table(TableLayout(spark, data_dir), spec, output)


def wide_table_my_quarter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    market: str = MY_QUARTER.market,
    months: Sequence[int] = MY_QUARTER.months,
) -> DataFrame:
    """Write the three-month wide table, with affluence and a month index."""
    spec = replace(MY_QUARTER, market=market, months=months)
    return write_wide_table(TableLayout(spark, data_dir), spec, output)


def wide_table_th_quarter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    market: str = TH_QUARTER.market,
    months: Sequence[int] = TH_QUARTER.months,
    list_months: Sequence[int] = TH_QUARTER.audience_months,
) -> DataFrame:
    """Write the three-month wide table, with separate audience list months and no affluence."""
    spec = replace(TH_QUARTER, market=market, months=months, list_months=list_months)
    return write_wide_table(TableLayout(spark, data_dir), spec, output)
