"""Device switches: reported handset changes, deduplicated across repeated deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from idpair.functions.columns import ColumnOrName, as_column

OLD_VENDOR = "device_old.device_vendor"
NEW_VENDOR = "device_new.device_vendor"
OLD_NAME = "device_old.device_name"
NEW_NAME = "device_new.device_name"


def switches(pairs: DataFrame) -> DataFrame:
    """Drop ``landed_at`` and deduplicate the pair rows."""
    return pairs.drop("landed_at").distinct()


def count_switches(
    pairs: DataFrame, by: Sequence[str], **derived: ColumnOrName
) -> DataFrame:
    """Count ``switches`` grouped by the ``by`` and ``derived`` columns.

    Pre-aggregating by id and a few labels before a join reduces even the most skewed id to one row
    per combination of those labels.
    """
    derived_cols: list[Column] = [
        as_column(value).alias(name) for name, value in derived.items()
    ]
    return switches(pairs).groupBy(*by, *derived_cols).agg(count("*").alias("switches"))


def get_switched_ids(pairs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return distinct ``key_cols``, with ``old_ifa`` renamed to ``ifa`` and ``switched`` true."""
    ids = pairs.withColumnRenamed("old_ifa", "ifa").select(*key_cols).distinct()
    return ids.withColumn("switched", lit(True))
