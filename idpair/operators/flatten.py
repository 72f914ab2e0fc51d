"""Flatten each ID pair's nested device structs into top-level columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from idpair.functions.devices import clean_year
from idpair.operators.bags import tally
from idpair.sources.schemas import DEVICE

SIDES = ("old", "new")
NESTED_COLUMNS = ("old_ifa", "new_ifa", "device_old", "device_new")
RAW_YEAR = "device_year_of_release"
COPIED_FIELDS = tuple(name for name in DEVICE.names if name != RAW_YEAR)


def flat_columns(extra_columns: Sequence[str] = ()) -> list[Column | str]:
    """Return the ID, flattened device and cleaned year columns in dashboard order.

    Device fields are prefixed with ``old_`` or ``new_``. ``extra_columns`` are inserted
    between the old and new device fields.
    """
    old_columns, new_columns = (
        [col(f"device_{side}.{name}").alias(f"{side}_{name}") for name in COPIED_FIELDS]
        for side in SIDES
    )
    year_columns = (
        clean_year(f"device_{side}.{RAW_YEAR}").alias(f"{side}_device_year_of_mfg")
        for side in SIDES
    )
    return [
        "old_ifa",
        "new_ifa",
        *old_columns,
        *extra_columns,
        *new_columns,
        *year_columns,
    ]


def flatten_rows(pairs_df: DataFrame) -> DataFrame:
    """Flatten both device structs in each row, keeping the market, month and IDs."""
    return pairs_df.select("market", "data_month", *flat_columns())


def count_devices_by_id(
    pairs_df: DataFrame, side: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Count rows grouped by the given side's ID and device, plus any ``carry`` columns."""
    return tally(pairs_df.select(f"{side}_ifa", f"device_{side}", *carry))
