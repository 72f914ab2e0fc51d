"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) and banded alignment.

A text is represented as a sequence of five-word shingles, ignoring case and ASCII punctuation.
The similarity of two texts is the fraction of matching columns in their optimal alignment, where
each unmatched shingle occupies its own column. For in-place edits this equals the Jaccard
similarity of the shingles; unlike Jaccard, it also decreases when passages are repeated or moved.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Maximum number of cells per matrix in a task, regardless of text length.
MATRIX_CELLS = 1 << 21

# Number of alignment columns processed at once, packed into the bits of one integer.
STRIPE = 4096

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class OrderMinHash:
    """Sketching parameters and similarity threshold for near-duplicate detection.

    Each of the ``sketches`` uses its own hash function to select the ``samples`` lowest-ranked
    shingles, kept in text order. With the defaults, two texts at the ``threshold`` share about
    half of their sketches, and fewer than one such pair in a million shares none.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 3
    sketches: int = 24

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return the shingle hashes in order. A text shorter than a shingle yields one hash."""
        width = min(self.shingle_words, len(words))
        num_shingles = len(words) - max(width - 1, 0)
        hashes = np.zeros(num_shingles, np.uint64)
        for offset in range(width):
            hashes += words[offset : offset + num_shingles]
            hashes *= _HASH_MULTIPLIER
        return _mix_hashes(hashes)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Hash each sketch's sampled shingles in order. An empty text yields no hashes."""
        labelled = label_occurrences(shingles)
        num_samples = min(self.samples, len(labelled))
        if not num_samples:
            return np.empty(0, np.int64)
        batch_size = max(1, MATRIX_CELLS // len(labelled))
        positions = np.empty((self.sketches, num_samples), np.intp)
        for start in range(0, self.sketches, batch_size):
            ranks = np.multiply.outer(
                self._multipliers[start : start + batch_size], labelled
            )
            positions[start : start + batch_size] = ranks.argpartition(num_samples - 1)[
                :, :num_samples
            ]
        positions.sort()
        keys = self._multipliers
        for sampled in labelled[positions].T:
            keys = (keys ^ sampled) * _HASH_MULTIPLIER
        return keys.view(np.int64)

    def matches_needed(self, shingles: int) -> int:
        """Return the minimum number of shingles that a near duplicate of any length must match."""
        return int(_ceil_with_tolerance(self.threshold * shingles))

    def merge_classes(
        self, texts: Sequence[np.ndarray], classes: np.ndarray
    ) -> np.ndarray:
        """Return ``classes`` after merging near duplicates in a small batch of word-hash arrays.

        Two texts are aligned only if they share enough shingles and are still in different classes.
        """
        shingles = [self.shingles(words) for words in texts]
        sizes = [len(text_shingles) for text_shingles in shingles]
        min_matches = _ceil_with_tolerance(
            np.add.outer(sizes, sizes) * self.threshold / (1 + self.threshold)
        )
        is_candidate = np.triu(
            _pairwise_intersection_sizes(list(map(label_occurrences, shingles)))
            >= min_matches,
            1,
        )
        classes = classes.copy()
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            for j in np.flatnonzero(is_candidate[i] & (classes != classes[i])):
                low, high = sorted((classes[i], classes[j]))
                if low != high and has_common_subsequence(
                    shingles[i], shingles[j], int(min_matches[i, j])
                ):
                    classes[classes == high] = low
        return classes

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return _mix_hashes(
            np.arange(1, self.sketches + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        ) | np.uint64(1)


def hash_words(text: str) -> np.ndarray:
    """Return a 32-bit hash for each word in the text."""
    words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make shingles distinct by rehashing each repeat with its occurrence index."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_indices = np.empty(len(shingles), np.uint64)
    run_starts = np.searchsorted(sorted_shingles, sorted_shingles)
    occurrence_indices[np.argsort(shingles, kind="stable")] = (
        np.arange(len(shingles)) - run_starts
    )
    return np.where(
        occurrence_indices > 0,
        _mix_hashes(shingles + occurrence_indices * _HASH_MULTIPLIER),
        shingles,
    )


def has_common_subsequence(one: np.ndarray, other: np.ndarray, min_length: int) -> bool:
    """Return whether two sequences have a common subsequence of at least ``min_length`` elements.

    The alignment can deviate from the diagonal by at most the number of unmatched elements, so only
    that band is computed, one stripe of columns at a time, using bit-parallel LCS (Hyyrö, 2004).
    """
    if min_length > min(len(one), len(other)):
        return False
    rows, columns = one.tolist(), other.tolist()
    carries = [0] * len(rows)
    for column_start in range(0, len(columns), STRIPE):
        stripe = columns[column_start : column_start + STRIPE]
        width = len(stripe)
        match_masks: dict[int, int] = {}
        for position, value in enumerate(stripe):
            match_masks[value] = match_masks.get(value, 0) | 1 << position
        unmatched = stripe_mask = (1 << width) - 1
        row_start = max(0, column_start - (len(columns) - min_length))
        row_end = min(len(rows), column_start + width + (len(rows) - min_length))
        for row in range(row_start, row_end):
            matches = unmatched & match_masks.get(rows[row], 0)
            if matches or carries[row]:
                total = unmatched + matches + carries[row]
                carries[row] = total >> width
                unmatched = (total | unmatched - matches) & stripe_mask
    return sum(carries) >= min_length


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of intersection sizes for all pairs of sets."""
    set_indices = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[element_ids]
    set_indices = set_indices[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[element_ids[is_shared]]
    num_shared = np.count_nonzero(frequencies > 1)
    batch_size = max(1, MATRIX_CELLS // len(sets))
    counts = np.zeros((len(sets), len(sets)))
    for start in range(0, num_shared, batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros(
            (len(sets), min(batch_size, num_shared - start)), np.float32
        )
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        counts += incidence @ incidence.T
    return counts


def _ceil_with_tolerance(counts: np.ndarray | float) -> np.ndarray:
    """Round up to integers, ignoring floating-point error just above an integer."""
    return np.ceil(counts * (1 - 1e-12)).astype(np.int64)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
    return hashes ^ hashes >> np.uint64(29)
