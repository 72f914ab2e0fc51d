"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Disable the Spark UI, and the per-expression Python call site capture that slows down planning.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "idpair") -> SparkSession:
    """Get or create a session, configured by ``spark-submit`` and ``SESSION_DEFAULTS``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    if shuffle_partitions and shuffle_partitions.isdigit():
        return int(shuffle_partitions)
    return spark.sparkContext.defaultParallelism


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` whose keys are not set in the session config."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the previous ones on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
