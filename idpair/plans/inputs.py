"""Read and validate the inputs of a wide table."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from idpair.functions.geo import geohash_prefix
from idpair.operators.flatten import NESTED_COLUMNS
from idpair.operators.joins import semi_join
from idpair.plans.spec import WideTableSpec
from idpair.session import settings, get_unset_defaults
from idpair.sources.keys import MARKET_MONTH_KEY
from idpair.sources.layouts import Layout
from idpair.sources.schemas import (
    AFFLUENCE,
    LISTS,
    PAIRS,
    TELCO,
    TELCO_ATTRIBUTES,
    homes_table,
)
from idpair.sources.tables import union_allow_missing
from idpair.storage.workspace import materialize

CARRIERS_COL = "cellular_carriers"


@dataclass(frozen=True)
class WideInputs:
    """A wide table's pairs, and its sources projected to ``old_ifa`` and the columns they add.

    ``others`` are affluence (where the market has it), audience lists and homes, in this order.
    """

    spec: WideTableSpec
    pairs: DataFrame
    telco: DataFrame
    others: list[DataFrame]

    @property
    def sources(self) -> list[DataFrame]:
        """All sources, in output column order."""
        return [self.telco, *self.others]

    def narrowed(self) -> "WideInputs":
        """Return a copy with sources filtered to the pairs' old ids by one materialized semi join.

        Most source rows match no pair, so this keeps all later steps at about the size of the
        pairs. The result is partitioned by source, so each step reads only the sources it needs.
        """
        tagged = union_allow_missing(
            df.withColumn("_source", lit(index))
            for index, df in enumerate(self.sources)
        )
        # Allowing more concurrent writers than sources avoids sorting by source on write.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": str(len(self.sources) + 1)
        }
        spark = tagged.sparkSession
        with settings(spark, get_unset_defaults(spark, writer_conf)):
            matched = materialize(
                semi_join(tagged, self.pairs, ["old_ifa"]), partition_by=["_source"]
            )
        telco, *others = (
            matched.filter(col("_source") == index).select(*source.columns)
            for index, source in enumerate(self.sources)
        )
        return replace(self, telco=telco, others=others)


def read_pairs(layout: Layout, spec: WideTableSpec) -> DataFrame:
    """Read the pairs for ``spec.months``, adding each month's 1-based position as ``month``."""
    pairs = layout.read(
        PAIRS.only(*NESTED_COLUMNS, *MARKET_MONTH_KEY), spec.market, spec.months
    )
    month_index = array_position(lit(list(spec.months)), col("data_month"))
    return pairs.withColumn("month", month_index.cast("int"))


def read_inputs(layout: Layout, spec: WideTableSpec) -> WideInputs:
    """Read the inputs, raising ``SchemaError`` if a required column is missing or mistyped."""
    market = spec.market
    old_ifa = col("ifa").alias("old_ifa")

    projection = TELCO.only("ifa", *TELCO_ATTRIBUTES, CARRIERS_COL, *MARKET_MONTH_KEY)
    telco = layout.read(projection, market, spec.months).select(
        old_ifa, *TELCO_ATTRIBUTES, CARRIERS_COL
    )

    others = []
    if spec.with_affluence:
        projection = AFFLUENCE.only("ifa", "final_affluence", *MARKET_MONTH_KEY)
        affluence = layout.read(projection, market, spec.months)
        others.append(
            affluence.select(old_ifa, col("final_affluence").alias("affluence"))
        )

    projection = LISTS.only("ifa", *spec.list_columns, *MARKET_MONTH_KEY)
    audiences = layout.read(projection, market, spec.audience_months)
    others.append(audiences.select(old_ifa, *spec.list_columns))

    regions = spec.regions
    projection = homes_table(market, regions).only(
        "ifa", "home_geohash", *regions, "data_month"
    )
    geohash6 = geohash_prefix("home_geohash").alias("home_geohash6")
    others.append(
        layout.read(projection, market, [spec.home_month]).select(
            old_ifa, geohash6, *regions
        )
    )

    return WideInputs(spec, read_pairs(layout, spec), telco, others)
