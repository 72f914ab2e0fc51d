"""Feature engineering and the holdout split shared by the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    collect_set,
    explode,
    floor,
    lit,
    log2,
    nullif,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from idpair.functions.columns import ColumnOrName, as_column, coalesce_zero
from idpair.functions.ids import is_tracked, normalize_text
from idpair.sources.keys import ID_KEY

# Placeholder values in the telco data for an unknown gender, age or carrier.
UNKNOWN_VALUES = ("u", "unknown", "")

# The mobile connection types from slowest to fastest.
NETWORK_TYPES = ["2g", "3g", "4g", "5g"]

HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

LABEL_CODES = 2**40


def is_held_out(ifa: ColumnOrName) -> Column:
    """Return whether the id is in the holdout set, which covers about 3 in 16 ids."""
    return substring(ifa, -1, 1).isin(*HOLDOUT_ID_SUFFIXES)


def log_bucket(amount: ColumnOrName, bands_per_doubling: int = 1) -> Column:
    """Return the log-scale bucket index of a positive amount."""
    return floor(log2(as_column(amount)) * bands_per_doubling)


def build_id_features(telco: DataFrame, by: Sequence[str] = tuple(ID_KEY)) -> DataFrame:
    """Build one row of numeric features per tracked id, or per the grouping columns in ``by``.

    ``gender`` and ``age`` are hash codes of the latest known label, ignoring case and padding.
    ``carriers`` is the maximum carrier count in one row; ``fastest`` and ``slowest`` rank the
    mobile networks used; ``activity`` is the log bucket of the maximum ad requests. Numeric values
    let Spark use hash aggregation, whereas strings would require two sorts.
    """
    network_rank = nullif(
        array_position(lit(NETWORK_TYPES), normalize_text("connection_type")), lit(0)
    )
    return (
        telco.filter(is_tracked("ifa"))
        .withColumn("network", network_rank)
        .groupBy(*by)
        .agg(
            _latest_label_code("gender").alias("gender"),
            _latest_label_code("age_cat").alias("age"),
            coalesce_zero(F.max(array_size("cellular_carriers"))).alias("carriers"),
            F.max("network").alias("fastest"),
            F.min("network").alias("slowest"),
            log_bucket(F.max("ad_requests")).alias("activity"),
        )
    )


def get_latest_carrier_sets(telco: DataFrame) -> DataFrame:
    """Return each tracked id's sorted ``carrier_set`` for its latest month with a known carrier."""
    carrier_history = collect_set(struct("data_month", "carrier"))
    latest_entries = F.filter(
        "seen", lambda entry: entry["data_month"] == col("last_month")
    )
    return (
        telco.filter(is_tracked("ifa"))
        .select(*ID_KEY, "data_month", explode("cellular_carriers").alias("carrier"))
        .withColumn("carrier", normalize_text("carrier"))
        .filter(~col("carrier").isin(*UNKNOWN_VALUES))
        .groupBy(*ID_KEY)
        .agg(carrier_history.alias("seen"), F.max("data_month").alias("last_month"))
        .select(*ID_KEY, sort_array(latest_entries["carrier"]).alias("carrier_set"))
    )


def _latest_label_code(label: ColumnOrName) -> Column:
    """Aggregate to the hash code of the latest known label.

    The month is packed into the high bits above the code, so the maximum is the latest value.
    """
    normalized = normalize_text(label)
    code = when(
        ~normalized.isin(*UNKNOWN_VALUES), pmod(xxhash64(normalized), lit(LABEL_CODES))
    )
    return F.max(col("data_month") * LABEL_CODES + code) % LABEL_CODES
