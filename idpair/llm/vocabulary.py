"""Word-to-id encoding with a per-text cost that is independent of vocabulary size."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel id for out-of-vocabulary words, which are kept as text.
RARE_WORD_ID = -1

_HASH_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of frequent ``words``. Each worker that receives it builds the index once."""

    words: pa.Array

    def number(self, tokens: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
        """Return each token's word id (or ``RARE_WORD_ID``) and the rare tokens in input order."""
        flat_tokens = tokens.flatten()
        encoded = flat_tokens.dictionary_encode()
        indices = self._index.get_indexer(hash_words(encoded.dictionary))
        candidates = self.words.take(pa.array(indices, mask=indices < 0))
        is_match = (
            pc.equal(candidates, encoded.dictionary)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        word_ids = (
            np.where(is_match, indices, RARE_WORD_ID)
            .astype(np.int32)
            .take(encoded.indices.to_numpy())
        )
        return word_ids, flat_tokens.take(np.flatnonzero(word_ids == RARE_WORD_ID))

    @cached_property
    def _index(self) -> pd.Index:
        """Hash index of the words. On a collision, the later word is always treated as rare."""
        hashes = hash_words(self.words)
        return pd.Index(
            np.where(pd.Index(hashes).duplicated(), ~np.arange(len(hashes)), hashes)
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a non-negative hash of each word that is deterministic across processes."""
    hashes = [np.empty(0, np.int64)]
    for start in range(0, len(words), _HASH_BATCH_SIZE):
        data, offsets = get_bytes_and_offsets(words.slice(start, _HASH_BATCH_SIZE))
        # Read words in 8-byte chunks and shift out any bytes past the end of a word.
        chunk_counts = (np.diff(offsets) + 7) >> 3
        chunk_offsets = np.append(0, np.cumsum(chunk_counts))
        word_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        byte_positions = (offsets - 8 * chunk_offsets)[word_indices] + np.arange(
            0, 8 * len(word_indices), 8
        )
        remaining_bytes = offsets[1:][word_indices] - byte_positions
        padded = np.append(data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(data), "<i8", padded, strides=(1,))[byte_positions]
        chunks <<= 8 * np.maximum(8 - remaining_bytes, 0)
        prefix_sums = np.append(0, np.cumsum(mixed(mixed(chunks) + remaining_bytes)))
        hashes.append(mixed(np.diff(prefix_sums[chunk_offsets])))
    return np.concatenate(hashes)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each 64-bit integer into a non-negative hash."""
    bits = ~values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> np.uint64(32)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits >>= np.uint64(2)
    return bits.view(np.int64)
