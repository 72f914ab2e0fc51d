"""Profile duplication and match rates of the sources' join keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from idpair.functions.columns import most_frequent, coalesce_zero, sum_where
from idpair.functions.ids import normalize_text
from idpair.operators.bags import COPIES_COL, tally
from idpair.operators.joins import semi_join
from idpair.sources.keys import MARKET_MONTH_KEY, OWNER_MONTH_KEY
from idpair.sources.schemas import AFFLUENCE, LISTS, PAIRS, TELCO
from idpair.sources.tables import read_homes, read_table, read_tables, union_by_name


def read_monthly_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the sources of monthly ``ifa`` attributes, keyed by short name."""
    tables = read_tables(spark, data_dir, TELCO, AFFLUENCE, LISTS)
    return dict(zip(("telco", "affluence", "lifestage"), tables))


def extract_keys(pairs: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``source``, market, month and ``ifa`` per row; pairs yield sources "old" and "new"."""
    ids_by_side = create_map(lit("old"), "old_ifa", lit("new"), "new_ifa")
    pair_keys = pairs.select(
        explode(ids_by_side).alias("source", "ifa"), *MARKET_MONTH_KEY
    )
    source_keys = (
        df.select(lit(name).alias("source"), "ifa", *MARKET_MONTH_KEY)
        for name, df in sources.items()
    )
    return union_by_name([pair_keys, *source_keys])


def profile_keys(keys: DataFrame) -> DataFrame:
    """Profile ``extract_keys`` output per source, market and month: nulls, duplicates, top id."""
    has_id = col("ifa").isNotNull()
    return (
        tally(keys)
        .groupBy("source", *MARKET_MONTH_KEY)
        .agg(
            F.sum(COPIES_COL).alias("row_count"),
            sum_where(~has_id, COPIES_COL).alias("null_ids"),
            count("ifa").alias("distinct_ids"),
            count_if(has_id & (col(COPIES_COL) > 1)).alias("repeated_ids"),
            most_frequent("ifa", COPIES_COL).alias("top_id"),
            coalesce_zero(F.max(when(has_id, col(COPIES_COL)))).alias("top_rows"),
        )
    )


def source_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source's ids by month to show the expected join fan-out."""
    sources = {
        **read_monthly_sources(spark, data_dir),
        "home": read_homes(spark, data_dir, month=None),
    }
    return profile_keys(extract_keys(read_table(spark, data_dir, PAIRS), sources))


def compute_key_coverage(
    pairs: DataFrame,
    monthly_sources: Mapping[str, DataFrame],
    static_sources: Mapping[str, DataFrame],
) -> DataFrame:
    """Count each month's old ids found in each source, both exactly and ignoring case and padding.

    ``monthly_sources`` must contain the id in the pair's month; ``static_sources`` match in any
    month.
    """
    old_ids = pairs.select(*OWNER_MONTH_KEY).distinct()
    id_variants = create_map(
        lit(True), "old_ifa", lit(False), normalize_text("old_ifa")
    )
    lookups = old_ids.select(
        *MARKET_MONTH_KEY, explode(id_variants).alias("exactly", "spelling")
    )
    for sources, scope_cols in (
        (monthly_sources, MARKET_MONTH_KEY),
        (static_sources, ["market"]),
    ):
        lookups = lookups.join(
            _build_id_variants(sources, pairs, scope_cols),
            ["spelling", *scope_cols],
            "left",
        )
    is_exact = col("exactly")
    source_metrics = (
        struct(
            lit(name).alias("source"),
            count_if(is_exact & col("spelling").isNotNull()).alias("old_ids"),
            count_if(is_exact & col(name)).alias("matched"),
            count_if(~is_exact & col(name).isNotNull()).alias("matched_loosely"),
        )
        for name in [*monthly_sources, *static_sources]
    )
    return (
        lookups.groupBy(*MARKET_MONTH_KEY)
        .agg(array(*source_metrics).alias("sources"))
        .select(*MARKET_MONTH_KEY, inline("sources"))
        .withColumn("coverage", try_divide("matched", "old_ids"))
    )


def _build_id_variants(
    sources: Mapping[str, DataFrame], pairs: DataFrame, scope_cols: list[str]
) -> DataFrame:
    """Return one row per scope and raw or normalized id (``spelling``), with a flag per source.

    The flag is true if the source has that exact id, false if it only has ids that normalize to
    it, and null otherwise. Nearly all ids are already normalized, and those are shuffled only once
    for both exact and normalized matching.
    """
    source_ids = union_by_name(
        df.select(*scope_cols, "ifa", lit(name).alias("source"))
        for name, df in sources.items()
    ).dropna(subset="ifa")
    normalized_pairs = pairs.withColumn("tidy", normalize_text("old_ifa"))
    source_ids = semi_join(
        source_ids.withColumn("tidy", normalize_text("ifa")),
        normalized_pairs,
        ["tidy", *scope_cols],
    )
    id_variants = array_distinct(array("ifa", "tidy"))
    is_exact = col("spelling") == col("ifa")
    match_flags = (
        F.max(when(col("source") == name, is_exact)).alias(name) for name in sources
    )
    return (
        source_ids.withColumn("spelling", explode(id_variants))
        .groupBy("spelling", *scope_cols)
        .agg(*match_flags)
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's coverage of old ids and the matches lost to unnormalized ids."""
    pairs = read_table(spark, data_dir, PAIRS)
    return compute_key_coverage(
        pairs,
        read_monthly_sources(spark, data_dir),
        {"home": read_homes(spark, data_dir)},
    )
