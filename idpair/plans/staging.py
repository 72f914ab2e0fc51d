"""Stage selected source columns, one partition per delivery, for teams that need a snapshot.

Wide table builds read the sources directly and do not depend on staging.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, isnull, lit

from idpair.plans.spec import MY_QUARTER, TH_QUARTER
from idpair.sources.keys import MARKET_MONTH_KEY
from idpair.sources.layouts import FolderLayout, Layout, TableLayout
from idpair.sources.schemas import AFFLUENCE, LIFESTAGES, LISTS, TELCO, Table
from idpair.sources.tables import union_by_name, union_allow_missing
from idpair.storage.files import exists, join_path, require_absent
from idpair.storage.parquet import append_files, read_written
from idpair.storage.workspace import resolve_output_folder

MarketMonths = Mapping[str, Sequence[int]]

DELIVERY_KEY = ["source", *MARKET_MONTH_KEY, "lifestage"]
_MANIFEST_SCHEMA = pa.schema(
    (name, pa.int32() if name == "data_month" else pa.string())
    for name in [*DELIVERY_KEY, "status"]
)


@dataclass(frozen=True)
class StagingSpec:
    """The source columns and the months per market to stage."""

    table: Table
    months: MarketMonths

    def read(self, layout: Layout) -> DataFrame:
        """Validate the source schema and read the rows to stage."""
        return union_by_name(
            layout.read(self.table, *market_months)
            for market_months in self.months.items()
        )

    def folders(self, root: str) -> list[str]:
        """Return the partition path for each market and month."""
        return [
            join_path(root, f"market={market}", f"data_month={month}")
            for market, months in self.months.items()
            for month in months
        ]

    def write(self, df: DataFrame, root: str) -> DataFrame:
        """Write ``df`` under ``root`` and read the written partitions back as one DataFrame.

        The output is partitioned by market, month and, if present, lifestage. All partitions are
        written in one scan, without a shuffle. ``root`` may contain other months, but the job
        fails before writing if a target partition already exists.
        """
        spark = df.sparkSession
        lifestage_cols = ["lifestage"] * ("lifestage" in df.columns)
        require_absent(spark, *self.folders(root))
        append_files(df, root, [*MARKET_MONTH_KEY, *lifestage_cols])
        written_folders = [
            folder for folder in self.folders(root) if exists(spark, folder)
        ]
        staged_df = (
            read_written(spark, df.schema, root, *written_folders)
            if written_folders
            else df.limit(0)
        )
        # List names are never null, but Spark reads an empty-string partition value back as null.
        return staged_df.fillna("", lifestage_cols) if lifestage_cols else staged_df


_TELCO_COLUMNS = ("ifa", "gender", "age_cat", "cellular_carriers", "connection_type")
_MARKET_SPECS = (MY_QUARTER, TH_QUARTER)
QUARTER_STAGING_SPECS = {
    "telco": StagingSpec(
        TELCO.only(*MARKET_MONTH_KEY, *_TELCO_COLUMNS),
        {spec.market: spec.months for spec in _MARKET_SPECS},
    ),
    "affluence": StagingSpec(
        AFFLUENCE.only(*MARKET_MONTH_KEY, "ifa", "final_affluence"),
        {spec.market: spec.months for spec in _MARKET_SPECS if spec.with_affluence},
    ),
    "lifestage": StagingSpec(
        LISTS.only(*MARKET_MONTH_KEY, "lifestage", "ifa"),
        {spec.market: spec.audience_months for spec in _MARKET_SPECS},
    ),
}


def stage_deliveries(
    layout: FolderLayout,
    root: str,
    specs: Mapping[str, StagingSpec] = QUARTER_STAGING_SPECS,
) -> DataFrame:
    """Stage each source under ``<root>/<source>`` and return a delivery manifest.

    Each expected or discovered delivery has a ``status`` (``staged``, ``missing`` or ``not_due``)
    and row and id counts from the staged data. The standard audience lists are expected, as is any
    other list found in a source path. Nothing is written unless all sources pass validation and
    none of the target partitions exist.
    """
    spark = layout.spark
    sources = {name: spec.read(layout) for name, spec in specs.items()}
    for name, spec in specs.items():
        require_absent(spark, *spec.folders(join_path(root, name)))

    entries = [
        (name, *entry)
        for name in specs
        for entry in _build_manifest_rows(layout, specs[name])
    ]
    manifest = pa.Table.from_pylist(
        [dict(zip(_MANIFEST_SCHEMA.names, entry)) for entry in entries],
        _MANIFEST_SCHEMA,
    )
    staged_dfs = [
        specs[name].write(df, join_path(root, name)).withColumn("source", lit(name))
        for name, df in sources.items()
    ]
    return (
        union_allow_missing([spark.createDataFrame(manifest), *staged_dfs])
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.max("status").alias("status"),
            count_if(isnull("status")).alias("staged_rows"),
            count_distinct("ifa").alias("staged_ids"),
        )
    )


def _build_manifest_rows(layout: FolderLayout, spec: StagingSpec) -> Iterator[tuple]:
    found = {delivery[1:] for delivery in layout.deliveries(spec.table)}
    has_lifestage = "lifestage" in spec.table.schema.names
    list_names = (
        {*LIFESTAGES, *(name for *_, name in found)} if has_lifestage else {None}
    )
    expected = {
        (market, month, name)
        for market, months in spec.months.items()
        for month in months
        for name in list_names
    }
    by_status = {
        "staged": expected & found,
        "missing": expected - found,
        "not_due": found - expected,
    }
    return (
        (*delivery, status) for status in by_status for delivery in by_status[status]
    )


def _stage_source(
    source: str, layout: Layout, months: MarketMonths, output: str | None
) -> DataFrame:
    spec = replace(QUARTER_STAGING_SPECS[source], months=months)
    return spec.write(
        spec.read(layout), resolve_output_folder(layout.spark, output, source)
    )


def stage_telco_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: MarketMonths = QUARTER_STAGING_SPECS["telco"].months,
    layout: Layout | None = None,
) -> DataFrame:
    """Stage the quarter's telco profiles for both markets, keeping the five dashboard columns."""
    return _stage_source(
        "telco", layout or TableLayout(spark, data_dir), months, output
    )


def stage_affluence_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    market: str = MY_QUARTER.market,
    months: Sequence[int] = MY_QUARTER.months,
    layout: Layout | None = None,
) -> DataFrame:
    """Stage the quarter's affluence bands for MY, the only market with affluence data."""
    layout = layout or TableLayout(spark, data_dir)
    return _stage_source("affluence", layout, {market: months}, output).drop("market")


def stage_lifestage_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: MarketMonths = QUARTER_STAGING_SPECS["lifestage"].months,
    layout: Layout | None = None,
) -> DataFrame:
    """Stage each market's audience lists, keeping month and list name as partition columns."""
    return _stage_source(
        "lifestage", layout or TableLayout(spark, data_dir), months, output
    )
