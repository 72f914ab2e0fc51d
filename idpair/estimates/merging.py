"""Two-stage aggregation for merging sketches from a large number of tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

NUM_SHARDS = 256


def aggregate_in_two_stages(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregations: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Aggregate ``df`` by ``group_cols`` within each shard, then merge the partial results.

    ``aggregations`` maps each output column to its (partial, merge) aggregate expressions.

    Each scan task emits one sketch per group. A million tasks would overload the group's single
    reducer, so the sketches are first merged within ``NUM_SHARDS`` shards.
    """
    return (
        df.withColumn("shard", spark_partition_id() % NUM_SHARDS)
        .groupBy(*group_cols, "shard")
        .agg(
            *(
                partial_agg.alias(name)
                for name, (partial_agg, _) in aggregations.items()
            )
        )
        .groupBy(*group_cols)
        .agg(*(merge_agg.alias(name) for name, (_, merge_agg) in aggregations.items()))
    )
