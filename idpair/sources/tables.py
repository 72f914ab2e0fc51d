"""Readers for source tables stored as ``<table name>.parquet`` in a data folder."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from idpair.sources.schemas import (
    HOME_MONTH,
    REGION_COLUMNS,
    Table,
    check_schema,
    homes_table,
)
from idpair.storage.files import join_path

AREA_LEVELS = ("region", "district", "area")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames, matching columns by name rather than by position."""
    return reduce(DataFrame.unionByName, dfs)


def union_allow_missing(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path, which may be a single Parquet file or a folder."""
    return join_path(data_dir, f"{table.name}.parquet")


def select_declared_columns(df: DataFrame, table: Table, source: str) -> DataFrame:
    """Validate ``df`` against the table schema, then select its columns and struct fields."""
    check_schema(df, table.schema, source)
    selected_df = df.select(*table.schema.names)
    schema_matches = selected_df.schema.simpleString() == table.schema.simpleString()
    return selected_df if schema_matches else selected_df.to(table.schema)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table's declared columns from the data folder."""
    return select_declared_columns(
        spark.read.parquet(table_path(data_dir, table)), table, table.name
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read each of the given tables with ``read_table``."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_market_homes(spark: SparkSession, data_dir: str, market: str) -> DataFrame:
    """Read a market's homes, adding ``market`` and renaming region columns to ``AREA_LEVELS``."""
    region_columns = REGION_COLUMNS[market]
    return (
        read_table(spark, data_dir, homes_table(market, region_columns))
        .withColumnsRenamed(dict(zip(region_columns, AREA_LEVELS)))
        .withColumn("market", lit(market))
    )


def read_homes(
    spark: SparkSession, data_dir: str, month: int | None = HOME_MONTH
) -> DataFrame:
    """Union all markets' homes for the ``month`` snapshot, or for every snapshot if ``None``."""
    homes = union_by_name(
        read_market_homes(spark, data_dir, market) for market in REGION_COLUMNS
    )
    return homes if month is None else homes.filter(col("data_month") == month)
