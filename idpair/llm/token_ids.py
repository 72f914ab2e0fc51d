"""Encode texts as token ids, stored as little-endian unsigned 32-bit integers."""

import os
import struct
from dataclasses import dataclass, field
from functools import cached_property
from itertools import filterfalse
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BYTES_PER_ID = 4

# Per-worker cache limits on the number of words and bytes per word: about 100 MB in total.
CACHED_WORDS = 650_000
CACHED_WORD_BYTES = 40

# Number of uncached words per tokenizer call, joined by a rarely occurring separator.
WORDS_PER_CALL = 64
_SEPARATOR = b" ` "


@dataclass(frozen=True)
class Encoder:
    """A text encoder built from a tokenizer's JSON ``definition`` and an end-of-document id.

    ``by_word`` encodes each distinct word once, which is several times faster. Enable it only for
    tokenizers that discard whitespace; otherwise a word's ids depend on its neighbours.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Encoder":
        """Load a ``tokenizers`` JSON file. The file does not need to exist on executors."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, text: bytes) -> bytes:
        """Return the token ids of an entire UTF-8 text, followed by ``end_id``."""
        return self.encode_all(pa.array([text], pa.binary()))[0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Encode a batch (a few megabytes) of non-null binary texts, as in ``encode``."""
        if self.by_word:
            encoded = self._encode_by_word(texts)
        else:
            encoded = map(self._tokenize, texts.to_pylist())
        end_bytes = struct.pack("<I", self.end_id)
        return [ids + end_bytes for ids in encoded]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode by word, splitting and joining in Arrow so Python sees each distinct word once."""
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        ids = pa.array(self._look_up(dict_encoded.dictionary.to_pylist()), pa.binary())
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        cache_misses = list(filterfalse(cache.__contains__, words))
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch = cache_misses[start : start + WORDS_PER_CALL]
            cache.update(zip(batch, self._tokenize_each(batch)))
        ids = list(map(cache.__getitem__, words))
        for word in cache_misses:
            if len(word) > CACHED_WORD_BYTES:
                del cache[word]
        # Evict the newest entries, since frequent words tend to be cached first.
        if len(cache) > CACHED_WORDS:
            for _ in range(len(cache) - CACHED_WORDS * 3 // 4):
                cache.popitem()
        return ids

    def _tokenize_each(self, words: list[bytes]) -> list[bytes]:
        """Tokenize all words in one call, or individually if any contains the separator's ids."""
        parts = self._tokenize(_SEPARATOR.join(words)).split(self._divider_ids)
        if len(parts) == len(words) and not any(
            len(part) % BYTES_PER_ID for part in parts
        ):
            return parts
        return list(map(self._tokenize, words))

    def _tokenize(self, text: bytes) -> bytes:
        texts = [text.decode(errors="replace")]
        ids = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _divider_ids(self) -> bytes:
        return self._tokenize(_SEPARATOR) or b"\xff" * BYTES_PER_ID

    @cached_property
    def _known(self) -> dict[bytes, bytes]:
        return {}
