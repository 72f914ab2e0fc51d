"""As-of joins that attach the latest value known at each row's time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import last, lit

from idpair.operators.joins import lookup_join, semi_join
from idpair.sources.tables import union_allow_missing


def join_as_of(
    df: DataFrame,
    history_dfs: Sequence[DataFrame],
    join_keys: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Add the latest non-null value of each history column at or before each row's ``time_col``.

    Each history has ``join_keys``, ``time_col`` and its value columns; ties on time resolve to the
    greatest value. Lookup times and history values are unioned, aggregated to one row per key and
    time, and forward-filled, which avoids a range join against all earlier rows. ``df`` is read
    several times.
    """
    as_of_keys = [*join_keys, time_col]
    lookups_df = df.select(*as_of_keys, lit(True).alias("_asked"))
    events_df = union_allow_missing(
        [
            lookups_df,
            *(semi_join(history_df, df, join_keys) for history_df in history_dfs),
        ]
    )
    value_cols = events_df.drop(*as_of_keys, "_asked").columns

    running_window = (
        Window.partitionBy(*join_keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = (
        events_df.dropna(subset=as_of_keys)
        .groupBy(*as_of_keys)
        .agg(*(F.max(name).alias(name) for name in ["_asked", *value_cols]))
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in value_cols
            }
        )
        .filter("_asked")
        .drop("_asked")
    )
    return lookup_join(df, [filled_df], as_of_keys)
