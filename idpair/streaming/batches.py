"""Exactly-once micro-batch writes to versioned tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from idpair.storage.versioned import VersionedTable


def create_idempotent_writer(
    stream: DataFrame, table: VersionedTable, update: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Create a writer that calls ``update(batch, label)`` for each micro-batch.

    ``update`` must commit to ``table`` with that label. Spark may replay the last batch after a
    restart, so a batch is skipped if the latest commit already has its label. The table is the
    only state, so late-arriving rows are never dropped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.last_label() != label:
            update(batch, label)

    return stream.writeStream.foreachBatch(process_batch)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for repeated reads and unpersist it when the context exits."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
