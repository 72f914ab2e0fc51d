"""Tests for harmonic bin packing of token sequences."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from idpair.llm import token_ids
from idpair.llm.packing import (
    Chunk,
    assemble_sequences,
    iter_chunk_lengths,
    pack_sequences,
    pack_documents,
    packed_pieces,
    load_word_encoder,
)
from tests.comparison import count_row_occurrences
from tests.llm.corpora import make_df, generate_text, read_rows


@pytest.fixture(scope="module")
def encoder():
    return load_word_encoder()


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: np.array(
        tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4"
    )


def test_packs_every_token_exactly_once_without_gaps(spark, any_corpus, plain_ids):
    expected = Counter()
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        ids, start = plain_ids(text or ""), 0
        for length in iter_chunk_lengths(len(ids), 2048, 0.02):
            expected[
                doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids)
            ] += 1
            start += length
        assert start == len(ids)
    chunks = packed_pieces(spark, any_corpus).collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values(), default=0) <= 2048
    assert sum(sequence_lengths.values()) >= 0.97 * 2048 * len(sequence_lengths)


@given(st.integers(1, 10_000), st.integers(1, 4096), st.floats(0, 0.5))
def test_padding_is_bounded_by_slack_and_rounding(num_tokens, capacity, slack):
    lengths = list(iter_chunk_lengths(num_tokens, capacity, slack))
    assert sum(lengths) == num_tokens and 0 < min(lengths) <= max(lengths) <= capacity
    allocated_tokens = sum(capacity / (capacity // length) for length in lengths)
    assert allocated_tokens <= num_tokens * (1 + slack) + len(lengths)


def test_sequence_holds_k_chunks_of_size_class_k():
    chunks = [
        Chunk(None, 0, length, b"", length)
        for length in (50, 30, 90, 34, 26, 33, 20, 40)
    ]
    packed_lengths = [
        [chunk.length for chunk in sequence] for sequence in pack_sequences(chunks, 100)
    ]
    assert packed_lengths == [[90], [50, 34], [30, 26, 33], [40, 20]]


@settings(deadline=None)
@given(text=st.text(st.characters(codec="utf-8") | st.sampled_from(" \n`'sΣ́ ")))
def test_per_word_encoding_matches_tokenizer(encoder, plain_ids, text):
    assert encoder.encode(text.encode()) == plain_ids(text).tobytes()


def test_batch_encoding_matches_per_text_encoding(encoder, plain_ids):
    texts = [
        "left out",
        "",
        f" {generate_text(0, 300)} ` {generate_text(1)}\n",
        " \t",
        generate_text(0),
        "",
        "left out",
    ]
    encoded_batch = encoder.encode_all(pa.array(texts, pa.binary())[1:-1])
    assert encoded_batch == [plain_ids(text).tobytes() for text in texts[1:-1]]


def test_full_cache_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(token_ids, "CACHED_WORDS", 3)
    assert (
        load_word_encoder().encode(generate_text(0).encode())
        == plain_ids(generate_text(0)).tobytes()
    )


def test_packing_round_trips_regardless_of_input_order(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_ids.Encoder.from_file(path, end_id=50256)
    rows = [(i, f"{generate_text(i, 7 * i)}\n\n  x") for i in range(12)]
    chunks_df, reordered_df = (
        pack_documents(make_df(spark, input_rows).coalesce(1), encoder, 64)
        for input_rows in (rows, rows[::-1])
    )
    assert count_row_occurrences(chunks_df) == count_row_occurrences(reordered_df)

    assembled = assemble_sequences(chunks_df, pad_id=7, capacity=64).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    for row in assembled:
        assert sequences[row.sequence_id][sum(row.lengths) :] == [7] * (
            64 - sum(row.lengths)
        )
    ids_by_doc = defaultdict(list)
    for chunk in chunks_df.orderBy("start").collect():
        ids_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    tokenizer = Tokenizer.from_file(str(path))
    assert {
        doc_id: tokenizer.decode(ids) for doc_id, ids in ids_by_doc.items()
    } == dict(rows)
