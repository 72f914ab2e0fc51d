"""Schema drift handling for folders whose columns change between deliveries."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from idpair.sources.schemas import SchemaError, check_schema
from idpair.storage.files import glob, join_path
from idpair.storage.parquet import create_empty_df


def union_folders(
    spark: SparkSession, root: str, pattern: str, expected: StructType | None = None
) -> DataFrame:
    """Union the folders under ``root`` that match ``pattern``, merging their schemas.

    Columns are matched by name and are null where a folder lacks them. Partition directories such
    as ``data_month=202101`` become columns. The ``expected`` columns come first and are included
    even if no folder has them. If a column's type differs between two folders, a ``SchemaError``
    is raised that names the column and both folders.
    """
    expected = expected or StructType()
    folders = glob(spark, join_path(root, pattern))
    if not folders:
        return create_empty_df(spark, expected)
    try:
        df = spark.read.options(basePath=root, mergeSchema=True).parquet(*folders)
    except (Py4JJavaError, PySparkException):
        # Spark compares all Parquet footers in one parallel job, but its error omits the column.
        _check_types_agree(spark, folders)
        raise
    present_fields = [field for field in expected if field.name in df.columns]
    check_schema(df, StructType(present_fields), root)
    return create_empty_df(spark, expected).unionByName(df, allowMissingColumns=True)


def _check_types_agree(spark: SparkSession, folders: Sequence[str]) -> None:
    first_seen: dict[str, tuple[str, str]] = {}
    for folder in folders:
        for name, dtype in spark.read.parquet(folder).dtypes:
            first_dtype, first_folder = first_seen.setdefault(
                name.lower(), (dtype, folder)
            )
            if dtype != first_dtype:
                raise SchemaError(
                    f"column {name} is {first_dtype} in {first_folder} but {dtype} in {folder}"
                )
