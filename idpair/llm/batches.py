"""Helpers for processing Arrow batches of text in Python with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from idpair.storage.shipping import ship_library

# Approximate bytes of text processed at a time, regardless of Spark's batch size.
SLICE_BYTES = 4 << 20

# Small batches are coalesced until they reach this size.
MIN_BATCH_BYTES = 3 << 19


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(byte_lengths) - byte_lengths) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int = MIN_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Coalesce non-empty batches to at least ``min_bytes`` each; only the last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model and ship the library code it needs to the executors."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def make_text_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func``, which takes a text and any other values from the same row, as an Arrow UDF."""
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice in iter_slices(columns[0]):
            values = (column[row_slice].to_pylist() for column in columns)
            results.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and run it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()
