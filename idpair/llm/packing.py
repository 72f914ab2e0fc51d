"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A chunk longer than 1/(k+1) and at most 1/k of a sequence belongs to size class k, and a sequence
holds exactly k chunks of one class. This requires no search or global state, so each task packs its
own partition without a shuffle. A chunk at the low end of its class would waste up to half of its
slot, so documents are split further in that case.
"""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.taskcontext import TaskContext

from idpair.llm.batches import broadcast_model, iter_slices
from idpair.llm.corpus import read_corpus
from idpair.llm.expressions import coalesce_empty
from idpair.llm.token_ids import BYTES_PER_ID, Encoder

CAPACITY = 2048
OUTPUT_BATCH_ROWS = 2000

_CHUNK_SCHEMA = "start long, length long, ids binary, doc_tokens long"
_PLACEMENT_SCHEMA = "sequence_id long, offset long"


class Chunk(NamedTuple):
    """A span of ``length`` token ``ids`` from a document, beginning at token offset ``start``."""

    doc_id: object
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    max_padding_ratio: float = 0.02,
) -> DataFrame:
    """Return one row per ``Chunk``, with its ``sequence_id`` and ``offset`` in that sequence.

    Every token belongs to exactly one chunk, and a sequence's chunks are contiguous from offset 0.
    A document may add padding of up to ``max_padding_ratio`` times its length; a larger value means
    fewer splits. Sequence ids are unique but not consecutive.

    Null text is treated as empty and yields only the end token. Each row is a separate document,
    even if its id is null or duplicated. Long texts span as many sequences as needed, and empty
    input yields empty output. Chunks of equal length are placed in order of id and text. Other
    columns are ignored, regardless of name.
    """
    if capacity < 1 or max_padding_ratio < 0:
        raise ValueError("capacity must be positive and slack must not be negative")
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"doc_id {id_type}, {_CHUNK_SCHEMA}, {_PLACEMENT_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                encoded = broadcast_encoder.value.encode_all(batch["text"][row_slice])
                for doc_id, ids in zip(batch["doc_id"][row_slice].to_pylist(), encoded):
                    yield from _split_into_chunks(
                        doc_id, ids, capacity, max_padding_ratio
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence_id = TaskContext.get().partitionId() << 32
        rows = _assign_sequence_offsets(
            pack_sequences(iter_chunks(batches), capacity), first_sequence_id
        )
        while batch_rows := list(islice(rows, OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=arrow_schema
            )

    # Sort within partitions so that packing is deterministic across task retries.
    return (
        docs.select("doc_id", coalesce_empty("text").cast("binary").alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and chunk ``lengths``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(sorted_chunks["ids"], lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(BYTES_PER_ID, "little"))
    return chunks.groupBy("sequence_id").agg(
        rpad(ids, capacity * BYTES_PER_ID, padding).alias("ids"),
        sorted_chunks["length"].alias("lengths"),
    )


def iter_chunk_lengths(
    num_tokens: int, capacity: int, max_padding_ratio: float
) -> Iterator[int]:
    """Yield chunk lengths, splitting off full slots until the remainder meets the padding limit."""
    remaining = num_tokens
    while remaining:
        size_class = capacity // remaining
        fits_slot = size_class and capacity / size_class - remaining <= max(
            max_padding_ratio * num_tokens, 1
        )
        length = remaining if fits_slot else capacity // (size_class + 1)
        yield length
        remaining -= length


def pack_sequences(chunks: Iterable[Chunk], capacity: int) -> Iterator[list[Chunk]]:
    """Yield sequences of k chunks of size class k, then pack leftovers by first-fit decreasing."""
    open_bins: dict[int, list[Chunk]] = defaultdict(list)
    for chunk in chunks:
        size_class = capacity // chunk.length
        open_bins[size_class].append(chunk)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)
    yield from _first_fit(
        [chunk for open_bin in open_bins.values() for chunk in open_bin], capacity
    )


def _split_into_chunks(
    doc_id: object, ids: bytes, capacity: int, max_padding_ratio: float
) -> Iterator[Chunk]:
    num_tokens, start = len(ids) // BYTES_PER_ID, 0
    for length in iter_chunk_lengths(num_tokens, capacity, max_padding_ratio):
        chunk_token_ids = ids[start * BYTES_PER_ID : (start + length) * BYTES_PER_ID]
        yield Chunk(doc_id, start, length, chunk_token_ids, num_tokens)
        start += length


def _first_fit(chunks: list[Chunk], capacity: int) -> Iterator[list[Chunk]]:
    pending = sorted(chunks, key=lambda chunk: -chunk.length)
    while pending:
        sequence = []
        deferred = []
        remaining_capacity = capacity
        for chunk in pending:
            if chunk.length <= remaining_capacity:
                sequence.append(chunk)
                remaining_capacity -= chunk.length
            else:
                deferred.append(chunk)
        yield sequence
        pending = deferred


def _assign_sequence_offsets(
    sequences: Iterable[list[Chunk]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for chunk in sequence:
            yield *chunk, sequence_id, offset
            offset += chunk.length


def load_word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the word-level tokenizer (end id 1) from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Encoder.from_file(path, end_id=1, by_word=True)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk with a checksum."""
    chunks = pack_documents(
        read_corpus(spark, data_dir), load_word_encoder(tokenizer_dir)
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
