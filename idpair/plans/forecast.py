"""Forecast the size of a wide table from input row counts before building it."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from idpair.functions.columns import coalesce_zero
from idpair.operators.bags import COPIES_COL, tally
from idpair.operators.joins import lookup_join
from idpair.plans.inputs import CARRIERS_COL, WideInputs, read_inputs
from idpair.plans.spec import DASHBOARD_TABLES
from idpair.sources.layouts import TableLayout
from idpair.sources.tables import union_by_name, union_allow_missing

# Extra columns returned by ``count_matches`` that only the build needs.
BUILD_COLUMNS = ("pool_copies", "most_new_devices", "unlinked_rows")


class SizeEstimate(NamedTuple):
    """A wide table's row count, and upper bounds on the distinct rows per key in its two joins.

    ``per_*`` apply to each non-null id on that side, and ``without_*`` to the rows with a null id.
    All fields default to infinity when there is no forecast.
    """

    output_rows: float = math.inf
    per_old_id: float = math.inf
    per_new_id: float = math.inf
    without_old_id: float = math.inf
    without_new_id: float = math.inf


def forecast_rows(inputs: WideInputs) -> DataFrame:
    """Forecast the row count per ``old_ifa``, including null, after each step of the build.

    ``pair_rows`` is the input count, ``flat_rows`` the count after joining devices,
    ``enriched_rows`` after joining sources and ``output_rows`` after exploding carriers. The last
    three are doubles because they can overflow 64-bit integers. Only ids and array lengths are
    read, and the sources are aggregated per id before they are joined.
    """
    return count_matches(inputs).drop(*BUILD_COLUMNS)


def count_matches(inputs: WideInputs) -> DataFrame:
    """Compute the ``forecast_rows`` counts plus the per-id statistics that the build needs.

    ``pool_copies`` is how often each listed carrier is repeated in the id's carrier pool,
    ``most_new_devices`` is the maximum number of new devices matched by any of its pairs, and
    ``unlinked_rows`` counts its pairs with a null new id.
    """
    counts = _count_flat_rows(inputs).join(
        _count_source_rows(inputs), "old_ifa", "left"
    )
    rows_per_profile = col("flat_rows") * _at_least_one(col("combinations"))
    enriched_rows = rows_per_profile * _at_least_one(col("profiles"))
    if inputs.spec.own_carriers:
        output_rows = rows_per_profile * _at_least_one(col("unfolded"))
    else:
        output_rows = enriched_rows * _at_least_one(rows_per_profile * col("elements"))
    return counts.select(
        "old_ifa",
        "pair_rows",
        "flat_rows",
        enriched_rows.alias("enriched_rows"),
        output_rows.alias("output_rows"),
        when(col("elements") > 0, rows_per_profile).alias("pool_copies"),
        "most_new_devices",
        "unlinked_rows",
    )


def summarize_sizes(match_counts: DataFrame) -> SizeEstimate:
    """Aggregate ``count_matches`` in one pass; the bounds hold even if all matches are distinct."""
    max_distinct_rows = col("output_rows") / coalesce("pool_copies", lit(1))
    sizes = match_counts.agg(
        F.sum("output_rows").alias("output_rows"),
        F.max(when(isnotnull("old_ifa"), max_distinct_rows)).alias("per_old_id"),
        (F.max("most_new_devices") ** 2).alias("per_new_id"),
        F.max(when(isnull("old_ifa"), max_distinct_rows)).alias("without_old_id"),
        F.sum("unlinked_rows").alias("without_new_id"),
    )
    return SizeEstimate(**sizes.fillna(0).first().asDict())


def _count_source_rows(inputs: WideInputs) -> DataFrame:
    """Count each id's telco rows, carrier entries and ``combinations`` of other source rows."""
    marker_cols = [f"source_{index}" for index in range(len(inputs.others))]
    tagged_sources = [
        inputs.telco.select(
            "old_ifa", coalesce_zero(array_size(CARRIERS_COL)).alias("length")
        ),
        *(
            df.select("old_ifa", lit(1).alias(name))
            for df, name in zip(inputs.others, marker_cols)
        ),
    ]
    return (
        union_allow_missing(tagged_sources)
        .groupBy("old_ifa")
        .agg(
            F.count("length").alias("profiles"),
            F.sum("length").alias("elements"),
            (F.sum("length") + count_if(col("length") == 0)).alias("unfolded"),
            math.prod(_at_least_one(F.count(name)) for name in marker_cols).alias(
                "combinations"
            ),
        )
    )


def _count_flat_rows(inputs: WideInputs) -> DataFrame:
    id_pairs = inputs.pairs.select("old_ifa", "new_ifa")
    pair_rows = F.count("*")
    if inputs.spec.own_devices:
        new_device_count = lit(1.0)
        flat_rows = pair_rows.cast("double")
    else:
        duplicate_new_ids = tally(id_pairs.select("new_ifa")).filter(
            col(COPIES_COL) > 1
        )
        id_pairs = lookup_join(id_pairs, [duplicate_new_ids], ["new_ifa"])
        old_device_count = when(col("old_ifa").isNotNull(), pair_rows).otherwise(1)
        new_device_count = _at_least_one(col(COPIES_COL))
        flat_rows = old_device_count * F.sum(new_device_count)
    return id_pairs.groupBy("old_ifa").agg(
        pair_rows.alias("pair_rows"),
        flat_rows.alias("flat_rows"),
        F.max(new_device_count).alias("most_new_devices"),
        count_if(isnull("new_ifa")).alias("unlinked_rows"),
    )


def _at_least_one(count: Column) -> Column:
    """Treat a match count of 0 or null as 1, since a left join keeps each unmatched row once."""
    return greatest(count.cast("double"), lit(1.0))


def output_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the row counts per old id for each of the dashboard's wide tables."""
    layout = TableLayout(spark, data_dir)
    return union_by_name(
        forecast_rows(read_inputs(layout, spec)).select(
            lit(spec.name).alias("job"), "*"
        )
        for spec in DASHBOARD_TABLES
    )
