"""Count the n-grams of a corpus and sum n-gram weights per text.

An *n-gram* is two or more consecutive words joined by spaces. A *window* is the longest n-gram
starting at a given position and represents all its prefixes. Windows with a shared prefix go to the
same bucket, so a token is shuffled once rather than once per n-gram length, packed into a block
with others from its bucket.

Windows that start with a rare word are partitioned by that word, which also co-locates them with
its unigram weights. Those that start with a common word, or with a *heavy hitter* (a very frequent
word or n-gram), are partitioned by their next word, or salted if there is none. Hashing and
heavy-hitter sampling affect only the partitioning, never the results.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from idpair.llm.batches import coalesce_batches, broadcast_model, iter_slices
from idpair.llm.suffix_tree import tokenize
from idpair.llm.vocabulary import (
    RARE_WORD_ID,
    Vocabulary,
    get_bytes_and_offsets,
    hash_words,
    mixed,
)
from idpair.session import get_parallelism
from idpair.storage.workspace import materialize, materialized

# Approximate number of windows that a task processes at a time.
WINDOWS_PER_BUCKET = 500_000

# An n-gram is a heavy hitter if it reaches roughly this count and this fraction of all tokens.
HEAVY_COUNT = 20_000
HEAVY_HITTER_THRESHOLD = 1e-5
SAMPLED_SHARE = 0.001

# Windows are shuffled one part at a time, so only one part's shuffle data is on disk at once.
COUNTING_PARTS = 2
WEIGHING_PARTS = 5

# Padding token id for positions with no word.
NONE = -2

# Token ids and the text of the rare words among them, each followed by a space.
# Spark moves both as opaque bytes, without processing individual ids or words.
_TOKENS_SCHEMA = "numbers binary, rare_words binary"

# An encoded text: its tokens and the hash keys of a sample of its rare words and n-grams.
ENCODED_TEXT_SCHEMA = f"{_TOKENS_SCHEMA}, sampled array<long>"

_ALL_BUCKETS = -1
_BLOCKS_SCHEMA = f"part long, bucket long, {_TOKENS_SCHEMA}, payload binary"
_COUNTS_SCHEMA = (
    "gram string, length long, count long, heavy boolean, seen long, alone boolean"
)


@dataclass(frozen=True)
class TextPacker:
    """Serializes tokenized texts and samples their ``width``-word windows to find heavy hitters."""

    width: int
    sampled_share: float = field(default_factory=lambda: SAMPLED_SHARE)

    def columns(
        self, numbers: np.ndarray, rare_words: pa.Array, offsets: np.ndarray
    ) -> dict:
        """Convert ``Vocabulary.number`` output to ``ENCODED_TEXT_SCHEMA`` columns.

        ``offsets`` gives the row boundaries.
        """
        tokens = _Tokens(numbers, _append_space(rare_words))
        sample_mask = self._chance.random(len(numbers)) < self.sampled_share
        sample = _Windows.of_texts(tokens, offsets, sample_mask)
        keys = [tokens.word_keys(sample.starts)]
        for step in range(1, self.width):
            keys.append(tokens.longer_keys(keys[-1], sample.starts + step))
        key_mask = np.arange(self.width) < sample.left[:, None]
        key_mask[:, 0] = numbers[sample.starts] == RARE_WORD_ID
        key_offsets = np.searchsorted(
            np.repeat(sample.starts, key_mask.sum(axis=1)), offsets - 1
        )
        sampled_keys = pa.ListArray.from_arrays(
            key_offsets, np.column_stack(keys)[key_mask]
        )
        return {**tokens.packed(offsets), "sampled": sampled_keys}

    @cached_property
    def _chance(self) -> np.random.Generator:
        return np.random.default_rng(TaskContext.get().partitionId())


def count_frequent_ngrams(
    texts: DataFrame, vocab_bc: Broadcast, n_tokens: int, width: int, min_count: int
) -> DataFrame:
    """Count the n-grams of up to ``width`` words that occur at least ``min_count`` times.

    Each row holds a ``gram`` with its ``length`` and ``count``. An n-gram's context is all but its
    last word. Unless the context is a heavy hitter or a common word, ``seen`` is its count and
    ``alone`` is whether this is the only returned n-gram with that context. The common-word
    vocabulary ``vocab_bc`` and the corpus size ``n_tokens`` do not affect the counts.
    """
    packer = TextPacker(width)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                words = tokenize(batch["text"][rows])
                columns = packer.columns(
                    *vocab_bc.value.number(words), words.offsets.to_numpy()
                )
                yield pa.record_batch(columns)

    def count(blocks: pa.Table) -> pa.Table:
        return _count_bucket(blocks, vocab_bc.value.words, width, min_count)

    with materialized(
        texts.mapInArrow(encode_batches, ENCODED_TEXT_SCHEMA)
    ) as encoded_df:
        partitioner = _Dealer.sampled(encoded_df, n_tokens, width, COUNTING_PARTS)
        counts_df = _materialize_and_union(
            partitioner.windows(encoded_df, part)
            .groupBy("bucket")
            .applyInArrow(count, _COUNTS_SCHEMA)
            for part in range(partitioner.parts)
        )
    heavy_df = (
        counts_df.where("heavy")
        .groupBy("gram", "length")
        .agg(F.sum("count").alias("count"))
    )
    heavy_df = materialize(heavy_df.where(col("count") >= min_count))
    heavy_df = heavy_df.withColumns({"heavy": lit(True), "alone": lit(False)})
    non_heavy_df = counts_df.where(~col("heavy")).withColumn("heavy", lit(False))
    return non_heavy_df.unionByName(heavy_df, allowMissingColumns=True)


def sum_ngram_weights(
    texts: DataFrame, weights: DataFrame, vocab_bc: Broadcast, width: int
) -> DataFrame:
    """Sum the ``weights`` of every ``gram`` occurrence for each ``row`` of ``texts``.

    ``texts`` has the ``ENCODED_TEXT_SCHEMA`` columns and ``n_tokens``. All columns of ``weights``
    other than ``gram`` are doubles and are summed separately. Unigrams are included unless they are
    in the common-word vocabulary ``vocab_bc``. Texts with no weighted n-gram are omitted. Only the
    weights of heavy hitters are broadcast.
    """
    names = weights.drop("gram").columns
    n_tokens = texts.agg(F.sum("n_tokens")).first()[0] or 0
    texts = texts.select("row", "numbers", "rare_words", "sampled")
    partitioner = _Dealer.sampled(texts, n_tokens, width, WEIGHING_PARTS)
    ngrams_df = materialize(partitioner.grams(weights, vocab_bc))
    is_heavy = col("bucket") == _ALL_BUCKETS
    heavy_bc = broadcast_model(texts.sparkSession, ngrams_df.where(is_heavy).toArrow())
    n_buckets = partitioner.buckets

    def compute_partial_sums(windows: pa.Table, ngrams: pa.Table) -> pa.Table:
        rows, sums = _sum_bucket_weights(
            windows, [ngrams, heavy_bc.value], width, len(names)
        )
        return _partition_sums(rows, sums, n_buckets)

    def merge_sums(blocks: pa.Table) -> pa.Table:
        return _merge_partial_sums(blocks, names)

    totals_df = _materialize_and_union(
        partitioner.windows(texts, part)
        .groupBy("bucket")
        .cogroup(ngrams_df.where(~is_heavy & (col("part") == part)).groupBy("bucket"))
        .applyInArrow(compute_partial_sums, "bucket long, rows binary, sums binary")
        .groupBy("bucket")
        .applyInArrow(
            merge_sums, ", ".join(["row long", *(f"{name} double" for name in names)])
        )
        for part in range(partitioner.parts)
    )
    heavy_bc.unpersist()
    return totals_df.groupBy("row").agg(*(F.sum(name).alias(name) for name in names))


@dataclass(frozen=True)
class _Tokens:
    """A sequence of token ids and the rare words among them, each with a trailing space."""

    numbers: np.ndarray
    rare_words: pa.Array

    @classmethod
    def unpacked(cls, tables: list[pa.Table]) -> "_Tokens":
        data = _from_bytes(tables, "rare_words", np.uint8)
        words = _to_bytes(data, np.append(0, np.flatnonzero(data == ord(" ")) + 1))
        return cls(_from_bytes(tables, "numbers", np.int32), words.view(pa.string()))

    def packed(self, offsets: np.ndarray) -> dict:
        """Serialize to ``_TOKENS_SCHEMA`` columns, split into rows at ``offsets``."""
        data, starts = get_bytes_and_offsets(self.rare_words)
        return {
            "numbers": _to_bytes(self.numbers, offsets.astype(np.int64)),
            "rare_words": _to_bytes(
                data, starts[np.searchsorted(self.rare_places, offsets)]
            ),
        }

    @cached_property
    def rare_places(self) -> np.ndarray:
        return np.flatnonzero(self.numbers == RARE_WORD_ID)

    @cached_property
    def codes(self) -> np.ndarray:
        """Per-token hash input, which depends only on the word and is negative for rare words."""
        codes = self.numbers.copy()
        codes[self.rare_places] = ~(hash_words(self.rare_words) >> 31)
        return codes

    def word_keys(self, positions: np.ndarray) -> np.ndarray:
        return self.codes[positions].astype(np.int64) << 32

    def longer_keys(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return mixed(keys + self.codes.take(positions, mode="wrap"))

    def parts(self, n_parts: int) -> np.ndarray:
        """For each token, assign the window starting just before it to a part with a cheap hash."""
        codes = self.codes.view(np.uint32)
        multiplier = np.uint32(0x9E3779B1)
        hashes = np.roll(codes, -1)
        hashes[self.rare_places] = 0
        hashes += codes * multiplier
        hashes *= multiplier
        hashes >>= 16
        hashes *= n_parts
        hashes >>= 16
        return np.roll(hashes, 1)


@dataclass(frozen=True)
class _Windows:
    """Token windows, each with a start, a count of words left in its text and optional payload."""

    tokens: _Tokens
    starts: np.ndarray
    left: np.ndarray
    payload: np.ndarray | None

    @classmethod
    def of_texts(
        cls,
        tokens: _Tokens,
        offsets: np.ndarray,
        mask: np.ndarray,
        rows: pa.Array | None = None,
    ) -> "_Windows":
        """Build the windows that start one position before each token selected by ``mask``.

        A text's first window starts at the preceding end marker; index -1 also holds one.
        """
        starts = np.flatnonzero(mask) - 1
        sizes = np.diff(np.searchsorted(starts, offsets - 1))
        payload = None if rows is None else np.repeat(rows.to_numpy(), sizes)
        return cls(tokens, starts, np.repeat(offsets[1:], sizes) - starts, payload)

    @classmethod
    def of_grams(cls, batch: pa.RecordBatch, vocab: Vocabulary) -> "_Windows":
        """Build a window per ``gram`` with its weights as payload, skipping common unigrams."""
        words = pc.split_pattern(batch["gram"].cast(pa.string()), " ")
        (token_ids, rare_words), offsets = vocab.number(words), words.offsets.to_numpy()
        starts, lengths = offsets[:-1], np.diff(offsets)
        idx = np.flatnonzero((lengths > 1) | (token_ids[starts] == RARE_WORD_ID))
        weights = np.column_stack(batch.drop_columns("gram").columns)
        return cls(
            _Tokens(token_ids, _append_space(rare_words)),
            starts[idx],
            lengths[idx],
            weights[idx],
        )

    def spelt(self, order: np.ndarray, width: int) -> _Tokens:
        """Gather each window's tokens, padded to ``width``, in the given ``order``."""
        # During the copy, rare tokens are encoded as this base minus their index in rare_words.
        rare_base_id, tokens = NONE - 1, self.tokens
        padded = np.pad(tokens.numbers, (1, width), constant_values=NONE)
        padded[tokens.rare_places + 1] = rare_base_id - np.arange(
            len(tokens.rare_places)
        )
        padded[0] = padded[len(tokens.numbers)]
        stride = padded.itemsize
        windows = np.ndarray(
            len(padded) - width, f"V{stride * width}", padded, strides=(stride,)
        )
        token_ids = windows[self.starts[order] + 1].view(np.int32)
        short_idx = np.flatnonzero((self.left < width)[order])
        for step in range(1, width):
            token_ids[short_idx[self.left[order[short_idx]] <= step] * width + step] = (
                NONE
            )
        rare_positions = np.flatnonzero(token_ids <= rare_base_id)
        rare_words = tokens.rare_words.take(rare_base_id - token_ids[rare_positions])
        token_ids[rare_positions] = RARE_WORD_ID
        return _Tokens(token_ids, rare_words)


@dataclass(frozen=True)
class _Dealer:
    """Skew-aware partitioner that assigns each window to a bucket within its part.

    The partition key is the hash of the window's shortest prefix that is neither a common word nor
    a heavy hitter.
    """

    heavy: pd.Index
    width: int
    parts: int
    buckets: int

    @classmethod
    def sampled(
        cls, texts: DataFrame, n_tokens: int, width: int, n_parts: int
    ) -> "_Dealer":
        cutoff = max(HEAVY_COUNT, HEAVY_HITTER_THRESHOLD * n_tokens) * SAMPLED_SHARE
        counts = texts.select(explode("sampled").alias("key")).groupBy("key").count()
        heavy_keys = (
            materialize(counts.where(col("count") >= cutoff))
            .toArrow()["key"]
            .to_numpy()
        )
        # Every batch sends a block to every bucket, so extra buckets would only make tiny blocks.
        n_cores = texts.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(n_cores, math.ceil(n_tokens / n_parts / WINDOWS_PER_BUCKET))
        return cls(pd.Index(heavy_keys), width, n_parts, n_buckets)

    def windows(self, texts: DataFrame, part: int) -> DataFrame:
        """Partition one ``part`` of the windows of ``texts`` into blocks.

        A window's payload is the ``row`` of its text or, if that column is absent, the length of
        its longest heavy-hitter prefix.
        """

        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches):
                tokens = _Tokens.unpacked([batch])
                offsets = (
                    get_bytes_and_offsets(batch["numbers"])[1]
                    // tokens.numbers.itemsize
                )
                rows = batch["row"] if "row" in batch.column_names else None
                windows = _Windows.of_texts(
                    tokens, offsets, tokens.parts(self.parts) == part, rows
                )
                yield self._deal(windows, part, salted=True)

        return texts.drop("sampled").mapInArrow(partition_batches, _BLOCKS_SCHEMA)

    def grams(self, weights: DataFrame, vocab_bc: Broadcast) -> DataFrame:
        """Partition the weighted n-grams into lookup blocks for the windows of all parts."""

        def partition_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches):
                ngrams = _Windows.of_grams(batch, vocab_bc.value)
                parts = ngrams.tokens.parts(self.parts).take(
                    ngrams.starts + 1, mode="wrap"
                )
                yield self._deal(ngrams, parts, salted=False)

        # Limit the file count: the weights come from many tables, and every part opens every file.
        n_partitions = max(self.buckets, get_parallelism(weights.sparkSession))
        return weights.coalesce(n_partitions).mapInArrow(
            partition_batches, _BLOCKS_SCHEMA
        )

    def _deal(
        self, windows: _Windows, parts: np.ndarray | int, salted: bool
    ) -> pa.RecordBatch:
        keys, heavy_length = self._keys(windows)
        payload = heavy_length if windows.payload is None else windows.payload
        buckets = (keys >> 31) * self.buckets >> 31
        heavy_idx = np.flatnonzero(heavy_length == np.minimum(windows.left, self.width))
        if salted:
            salts = windows.left[heavy_idx] + TaskContext.get().partitionId()
            buckets[heavy_idx] = (buckets[heavy_idx] + salts) % self.buckets
        else:
            buckets[heavy_idx] = _ALL_BUCKETS

        block_ids = (buckets + 1) * self.parts + parts
        sizes = np.bincount(block_ids)
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(len(sizes))), kind="stable"
        )
        nonempty_blocks = np.flatnonzero(sizes)
        offsets = np.append(0, np.cumsum(sizes[nonempty_blocks]))
        return pa.record_batch(
            {
                "part": nonempty_blocks % self.parts,
                "bucket": nonempty_blocks // self.parts - 1,
                **windows.spelt(order, self.width).packed(offsets * self.width),
                "payload": _to_bytes(payload[order], offsets),
            }
        )

    def _keys(self, windows: _Windows) -> tuple[np.ndarray, np.ndarray]:
        tokens = windows.tokens
        starts = windows.starts
        remaining = windows.left
        unigram_keys = tokens.word_keys(starts)
        rare_idx = np.flatnonzero(unigram_keys < 0)
        non_heavy_idx = rare_idx[self.heavy.get_indexer(unigram_keys[rare_idx]) < 0]
        keys = tokens.longer_keys(unigram_keys, starts + 1)
        heavy_length = np.ones(len(keys), np.int16)
        keys[non_heavy_idx], heavy_length[non_heavy_idx] = (
            mixed(unigram_keys[non_heavy_idx]),
            0,
        )
        heavy_idx = np.flatnonzero(self.heavy.get_indexer(keys) >= 0)
        heavy_idx = heavy_idx[
            (heavy_length[heavy_idx] == 1) & (remaining[heavy_idx] > 1)
        ]
        for length in range(2, self.width + 1):
            heavy_length[heavy_idx] = length
            extend_idx = heavy_idx[
                np.minimum(remaining[heavy_idx], self.width) > length
            ]
            keys[extend_idx] = tokens.longer_keys(
                keys[extend_idx], starts[extend_idx] + length
            )
            heavy_idx = extend_idx[self.heavy.get_indexer(keys[extend_idx]) >= 0]
        return keys, heavy_length


def _count_bucket(
    blocks: pa.Table, common_words: pa.Array, width: int, min_count: int
) -> pa.Table:
    """Count the n-grams in one bucket. Counts are partial for heavy hitters and complete otherwise.

    No n-gram is more frequent than its prefix, so windows with an infrequent prefix are pruned.
    """
    token_ids, rare_words = _unpack_windows([blocks], width, len(common_words))
    words = pa.concat_arrays([common_words, pc.ascii_rtrim(rare_words, " ")])
    heavy_length = _decode_payload([blocks], np.int16)
    tables = []
    window_idx = np.arange(len(token_ids))
    ngram_ids = token_ids[:, 0].astype(np.int64)
    for length in range(2, width + 1):
        last_words = token_ids[:, length - 1][window_idx]
        context_counts = np.bincount(ngram_ids)
        has_word = last_words != NONE
        window_idx = window_idx[has_word]
        ngram_ids, keys = pd.factorize((ngram_ids * len(words) + last_words)[has_word])
        counts = np.bincount(ngram_ids)
        example_idx = np.empty(len(counts), np.int64)
        example_idx[ngram_ids] = window_idx
        is_frequent = (heavy_length[example_idx] >= length) | (counts >= min_count)
        frequent = np.flatnonzero(is_frequent)
        active_idx = np.flatnonzero(is_frequent[ngram_ids])
        example_idx, context_ids = example_idx[frequent], keys[frequent] // len(words)
        is_context_local = heavy_length[example_idx] < length - 1
        ngram_words = (
            words.take(token_ids[example_idx, step]) for step in range(length)
        )
        columns = {
            "gram": pc.binary_join_element_wise(*ngram_words, " "),
            "length": np.full(len(frequent), length),
            "count": counts[frequent],
            "heavy": heavy_length[example_idx] >= length,
            "seen": pa.array(context_counts[context_ids], mask=~is_context_local),
            "alone": is_context_local & (np.bincount(context_ids)[context_ids] == 1),
        }
        tables.append(pa.table(columns))
        window_idx = window_idx[active_idx]
        ngram_ids = ngram_ids[active_idx]
    return pa.concat_tables(tables)


def _sum_bucket_weights(
    window_blocks: pa.Table, weight_tables: list[pa.Table], width: int, columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row ids in one bucket and their summed weights.

    A window is pruned as soon as no weighted n-gram shares its prefix.
    """
    token_ids, _ = _unpack_windows([*weight_tables, window_blocks], width)
    weights = _decode_payload(weight_tables, np.float64).reshape(-1, columns)
    row_idx, rows = pd.factorize(_decode_payload([window_blocks], np.int64))
    sums = np.zeros((columns, len(rows)))
    # ``NONE`` is treated as an extra word that appears in no n-gram.
    n_prefixes = vocab_size = int(token_ids.max(initial=0)) + 1 - NONE
    lookup, windows = np.split(token_ids, [len(weights)])
    lookup_idx = np.arange(len(lookup))
    window_idx = np.arange(len(windows))
    lookup_ids = lookup[:, 0].astype(np.int64)
    ngram_ids = windows[:, 0].astype(np.int64)
    last_positions = np.count_nonzero(lookup != NONE, axis=1) - 1
    for step in range(width):
        if step:
            lookup_ids, keys = pd.factorize(
                lookup_ids * vocab_size + lookup[:, step][lookup_idx]
            )
            ngram_ids = pd.Index(keys).get_indexer(
                ngram_ids * vocab_size + windows[:, step][window_idx]
            )
            active_idx = np.flatnonzero(ngram_ids >= 0)
            window_idx = window_idx[active_idx]
            ngram_ids = ngram_ids[active_idx]
            n_prefixes = len(keys)
        is_terminal = last_positions[lookup_idx] == step
        terminal_ids = lookup_ids[is_terminal]
        is_weighted = np.zeros(n_prefixes, bool)
        is_weighted[terminal_ids] = True
        hits = np.flatnonzero(is_weighted[ngram_ids])
        hit_rows = row_idx[window_idx[hits]]
        hit_ids = ngram_ids[hits]
        for total, values in zip(sums, weights[lookup_idx[is_terminal]].T):
            if values.any():
                total += np.bincount(
                    hit_rows, np.bincount(terminal_ids, values)[hit_ids], len(rows)
                )
        lookup_idx = lookup_idx[~is_terminal]
        lookup_ids = lookup_ids[~is_terminal]
    nonzero_idx = np.flatnonzero(sums.any(axis=0))
    return rows[nonzero_idx], sums.take(nonzero_idx, axis=1).T


def _partition_sums(rows: np.ndarray, sums: np.ndarray, buckets: int) -> pa.Table:
    """Hash-partition partial sums by row id.

    A text has a partial sum in nearly every bucket, so sums are shuffled in blocks, like windows.
    """
    bucket_ids = (mixed(rows) >> 16) % buckets
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    block_starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    offsets = np.append(block_starts, len(order))
    return pa.table(
        {
            "bucket": bucket_ids[order[block_starts]],
            "rows": _to_bytes(rows[order], offsets),
            "sums": _to_bytes(sums.take(order, axis=0), offsets),
        }
    )


def _merge_partial_sums(
    blocks: pa.Table, names: Sequence[str] = ("weight",)
) -> pa.Table:
    row_idx, rows = pd.factorize(_from_bytes([blocks], "rows", np.int64))
    sums = _from_bytes([blocks], "sums", np.float64).reshape(-1, len(names))
    return pa.table(
        [rows, *(np.bincount(row_idx, values) for values in sums.T)], ["row", *names]
    )


def _unpack_windows(
    tables: list[pa.Table], width: int, n_common: int = 0
) -> tuple[np.ndarray, pa.Array]:
    """Return a row of token ids per window, and the rare words, whose ids follow the common ids."""
    tokens = _Tokens.unpacked(tables)
    token_ids = tokens.numbers
    positions = tokens.rare_places
    rare = tokens.rare_words.dictionary_encode()
    token_ids[positions] = (
        max(n_common, token_ids.max(initial=RARE_WORD_ID) + 1) + rare.indices.to_numpy()
    )
    return token_ids.reshape(-1, width), rare.dictionary


def _append_space(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(words, "", " ")


def _decode_payload(tables: list[pa.Table], dtype: type) -> np.ndarray:
    return _from_bytes(tables, "payload", dtype)


def _to_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    buffers = [None, pa.py_buffer(offsets * row_bytes), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _from_bytes(tables: list[pa.Table], column: str, dtype: type) -> np.ndarray:
    columns = (pa.chunked_array(table[column]) for table in tables if table.num_rows)
    blocks = (
        get_bytes_and_offsets(chunk)[0]
        for values in columns
        for chunk in values.chunks
        if len(chunk)
    )
    return np.concatenate([np.empty(0, np.uint8), *blocks]).view(dtype)


def _materialize_and_union(parts: Iterator[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, map(materialize, parts))
