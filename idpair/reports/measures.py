"""The dashboard's headline measures, computed from a wide table."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
)

from idpair.functions.devices import parse_price_grade, usable_price
from idpair.operators.bags import COPIES_COL
from idpair.operators.flatten import SIDES
from idpair.plans.forecast import count_matches
from idpair.plans.inputs import WideInputs, read_inputs
from idpair.plans.spec import DASHBOARD_TABLES, WideTableSpec
from idpair.plans.wide_table import build_wide_bag
from idpair.sources.layouts import TableLayout
from idpair.sources.schemas import TELCO_ATTRIBUTES
from idpair.sources.tables import union_by_name, union_allow_missing
from idpair.storage.workspace import materialize

# Deduplication key that identifies a move in a wide table.
MOVE_COLUMNS = [
    f"{side}_{name}"
    for side in SIDES
    for name in ("ifa", "device_vendor", "platform", "price", "pricegrade")
]


def compute_measures(inputs: WideInputs) -> DataFrame:
    """Compute a wide table's measures overall and for every value of each dashboard filter.

    Each measure has two variants. Unprefixed measures count distinct ``moves`` once per filter
    value, where a move is an id pair with its own vendors, platforms, prices and grades. Measures
    prefixed with ``row_`` match a dashboard that counts ``table_rows``, including duplicates and
    device attributes joined from other pairs. Rates exclude rows where either side is unknown.
    """
    inputs, filters, outcomes = (
        inputs.narrowed(),
        _filter_columns(inputs.spec),
        _outcome_columns(),
    )
    filter_map = create_map(
        *(expr for name in filters for expr in (lit(name), col(name)))
    )
    values = {
        name: struct(column.cast("string").alias("value"))
        for name, column in filters.items()
    }

    matches = materialize(count_matches(inputs))
    own_device_inputs = replace(inputs, spec=replace(inputs.spec, own_devices=True))
    value_sets = (collect_set(value).alias(name) for name, value in values.items())
    moves = (
        build_wide_bag(own_device_inputs, matches)
        .groupBy(*MOVE_COLUMNS)
        .agg(*value_sets, lit(1).alias("moves"))
    )
    singleton_arrays = (array(value).alias(name) for name, value in values.items())
    table_rows = build_wide_bag(inputs, matches).select(
        *MOVE_COLUMNS, *singleton_arrays, COPIES_COL
    )
    return (
        union_allow_missing([moves, table_rows])
        .withColumns(outcomes)
        .select(
            *outcomes,
            "moves",
            COPIES_COL,
            explode(filter_map).alias("dimension", "values"),
        )
        .select("*", inline("values"))
        .groupBy("dimension", "value")
        .agg(
            count("moves").alias("moves"),
            *(_weighted_mean(name, "moves").alias(name) for name in outcomes),
            F.sum(COPIES_COL).alias("table_rows"),
            *(
                _weighted_mean(name, COPIES_COL).alias(f"row_{name}")
                for name in outcomes
            ),
        )
        .fillna({"table_rows": 0})
    )


def _outcome_columns() -> dict[str, Column]:
    old_price, new_price = (
        usable_price(f"{side}_price").cast("double") for side in SIDES
    )
    grades_up = parse_price_grade("old_pricegrade") - parse_price_grade(
        "new_pricegrade"
    )
    outcomes = {
        "vendor_loyalty": col("old_device_vendor") == col("new_device_vendor"),
        "platform_loyalty": col("old_platform") == col("new_platform"),
        "upgrade_rate": grades_up > 0,
        "downgrade_rate": grades_up < 0,
        "mean_price_step": new_price - old_price,
    }
    return {name: outcome.cast("double") for name, outcome in outcomes.items()}


def _weighted_mean(value_col: str, weight_col: str) -> Column:
    effective_weight = when(col(value_col).isNotNull(), col(weight_col))
    return F.sum(col(value_col) * effective_weight) / F.sum(effective_weight)


def _filter_columns(spec: WideTableSpec) -> dict[str, Column]:
    passthrough_cols = [*spec.month_columns, *TELCO_ATTRIBUTES]
    if spec.with_affluence:
        passthrough_cols.append("affluence")
    return {
        "total": lit("all"),
        "old_vendor": col("old_device_vendor"),
        "new_vendor": col("new_device_vendor"),
        "carrier": col("cellular_carriers"),
        "region": col(spec.regions[0]),
        **{name: col(name) for name in passthrough_cols},
    }


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moves, loyalty, upgrade rates and price changes per filter for each wide table."""
    layout = TableLayout(spark, data_dir)
    return union_by_name(
        compute_measures(read_inputs(layout, spec)).select(
            lit(spec.name).alias("job"), "*"
        )
        for spec in DASHBOARD_TABLES
    )
