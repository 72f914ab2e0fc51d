"""Helpers for write-once, Snappy-compressed Parquet output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from idpair.storage.files import require_absent

FILE_OPTIONS = {"compression": "snappy", "maxRecordsPerFile": 20_000_000}


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a folder that must not exist yet, and read the result back."""
    require_absent(df.sparkSession, folder)
    df.write.options(**FILE_OPTIONS).partitionBy(*partition_by).parquet(
        folder, "errorifexists"
    )
    return read_written(df.sparkSession, df.schema, folder)


def append_files(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to a folder, leaving any existing files unchanged."""
    df.write.options(**FILE_OPTIONS).partitionBy(*partition_by).parquet(
        folder, "append"
    )


def read_written(
    spark: SparkSession, schema: StructType, root: str, *folders: str
) -> DataFrame:
    """Read the Parquet data under ``root``, optionally limited to the given ``folders``.

    The explicit schema keeps empty tables readable and partition values such as "007" as strings.
    """
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*(folders or [root])).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)
