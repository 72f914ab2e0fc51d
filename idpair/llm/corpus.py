"""Read the tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from idpair.storage.files import join_path


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``.

    ``table`` is one of ``documents``, ``pages``, ``benchmark``, ``labels`` or ``conversations``.
    """
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))
