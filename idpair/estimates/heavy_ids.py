"""Detect heavy-hitter ids that would skew a join, without shuffling by id."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit

from idpair.estimates.merging import aggregate_in_two_stages
from idpair.quality.keys import extract_keys, read_monthly_sources
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table

# A frequent-items sketch of this size has a count error below 0.09% of the total rows.
SKETCH_MAX_ITEMS = 3000

HEAVY_HITTER_THRESHOLD = 0.00375


def find_heavy_hitters(keys: DataFrame) -> DataFrame:
    """Find ids whose estimated share of a source's rows is at least ``HEAVY_HITTER_THRESHOLD``.

    ``keys`` is the output of ``extract_keys``. Given the sketch's error bound, an id with 0.5% of
    the rows is always reported and one with less than 0.25% never is.
    """
    sketch_size = lit(SKETCH_MAX_ITEMS)
    top_k = lit(math.ceil(1 / HEAVY_HITTER_THRESHOLD))
    aggregations = {
        "sketch": (
            call_function("approx_top_k_accumulate", col("ifa"), sketch_size),
            call_function("approx_top_k_combine", col("sketch"), sketch_size),
        ),
        "source_rows": (count("*"), F.sum("source_rows")),
    }
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        aggregate_in_two_stages(keys.dropna(subset="ifa"), ["source"], aggregations)
        .select(
            "source",
            inline(frequent_items).alias("ifa", "estimated_rows"),
            "source_rows",
        )
        .filter(col("estimated_rows") >= HEAVY_HITTER_THRESHOLD * col("source_rows"))
    )


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the heavy-hitter ids in each source that would skew a join, in a single scan."""
    pairs = read_table(spark, data_dir, PAIRS)
    return find_heavy_hitters(
        extract_keys(pairs, read_monthly_sources(spark, data_dir))
    )
