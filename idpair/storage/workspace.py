"""Room for intermediate results, in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from idpair.session import settings, get_unset_defaults
from idpair.storage.files import join_path, make_folder, passing_folder
from idpair.storage.parquet import write_table

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Arrow batches are held off-heap in both the JVM and Python, so cap their size for wide rows.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="idpair-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output`` if provided, otherwise an unused path in the shared folder."""
    if output:
        return str(output)
    return join_path(
        make_folder(spark, get_shared_folder(spark), "idpair-output-"), name
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to temporary Parquet, kept until application exit, and read it back.

    The copy survives executor loss and truncates the lineage. Parquet also gives downstream steps
    column pruning and accurate sizes for join planning. The upstream shuffle files are cleaned up
    immediately, since nothing reads them again.
    """
    spark = rows.sparkSession
    folder = make_folder(
        spark, get_shared_folder(spark), "idpair-scratch-", temporary=True
    )
    return _write_intermediate(rows, folder, partition_by)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the temporary files when the context exits."""
    spark = rows.sparkSession
    with passing_folder(spark, get_shared_folder(spark), "idpair-scratch-") as folder:
        yield _write_intermediate(rows, folder)


def _write_intermediate(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    with settings(
        spark, get_unset_defaults(spark, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF)
    ):
        return write_table(rows, join_path(folder, "rows"), partition_by)
