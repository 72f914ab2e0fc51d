"""Tests for Order MinHash clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from idpair.llm import near_duplicates, order_minhash
from idpair.llm.corpus import read_corpus
from idpair.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_classes,
    near_duplicate_classes,
)
from idpair.llm.order_minhash import OrderMinHash, has_common_subsequence, hash_words
from tests.comparison import count_row_occurrences
from tests.llm.corpora import apply_random_edits, make_df, generate_text, read_rows

METHOD = OrderMinHash()


def lcs_length(left, right):
    curr_row = [0] * (len(right) + 1)
    for left_value in left:
        prev_row = curr_row.copy()
        for j, right_value in enumerate(right):
            curr_row[j + 1] = max(
                curr_row[j], prev_row[j + 1], prev_row[j] + (right_value == left_value)
            )
    return curr_row[-1]


def cluster_by_brute_force(rows):
    def build_shingles(text):
        word_hashes = hash_words(text).tolist()
        starts = range(max(len(word_hashes) - 4, min(len(word_hashes), 1)))
        return [tuple(word_hashes[start : start + 5]) for start in starts]

    shingles = {text or "": build_shingles(text or "") for _, text in rows}
    counts, classes = {text: Counter(seq) for text, seq in shingles.items()}, {
        text: text for text in shingles
    }
    for left, right in combinations(sorted(shingles, key=len), 2):
        min_overlap = max(len(shingles[left]) + len(shingles[right]), 1) * 4 / 9
        if (
            len(shingles[left]) >= min_overlap
            and (counts[left] & counts[right]).total() >= min_overlap
        ):
            old_label, new_label = classes[right], classes[left]
            if (
                old_label != new_label
                and lcs_length(shingles[left], shingles[right]) >= min_overlap
            ):
                classes = {
                    text: new_label if label == old_label else label
                    for text, label in classes.items()
                }

    def get_min_doc_id(text):
        ids = (
            doc_id
            for doc_id, doc_text in rows
            if classes[doc_text or ""] == classes[text or ""]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return Counter((doc_id, get_min_doc_id(text)) for doc_id, text in rows)


def test_duplicate_classes_match_brute_force(spark, any_corpus):
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    assert count_row_occurrences(
        near_duplicate_classes(spark, any_corpus)
    ) == cluster_by_brute_force(rows)


@pytest.mark.parametrize("block_texts", [1, 6])
def test_finds_duplicates_across_blocks(spark, as_if_huge, monkeypatch, block_texts):
    """A shared passage dominates every text, so duplicates collide only in hot buckets, if at all."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    minhash = OrderMinHash(samples=1, sketches=1)
    passage = generate_text("passage", 140)
    texts = [
        apply_random_edits(f"{passage} {generate_text(i // 3, 50)}", i, 2)
        for i in range(90)
    ]
    texts += [apply_random_edits(passage, i, 1 + i % 3) for i in range(60)]
    buckets = [minhash.sketch(minhash.shingles(hash_words(text)))[0] for text in texts]
    hot_bucket = Counter(buckets).most_common(1)[0][0]
    rows = [
        row for row, bucket in zip(enumerate(texts), buckets) if bucket == hot_bucket
    ]

    expected = cluster_by_brute_force(rows)
    assert 10 < len({class_id for _, class_id in expected}) < len(rows) - 30
    assert (
        count_row_occurrences(find_duplicate_classes(make_df(spark, rows), minhash))
        == expected
    )


def test_deduplication_keeps_one_unchanged_row_per_class(
    spark, odd_corpus, no_broadcasts
):
    docs_df = read_corpus(spark, odd_corpus)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    dropped = Counter(
        row[0]
        for row in (
            count_row_occurrences(docs_df) - count_row_occurrences(deduped_df)
        ).elements()
    )
    assert dropped == {None: 2, 2: 1, 4: 1, 20: 1} and count_row_occurrences(
        deduped_df
    ) <= count_row_occurrences(docs_df)


@given(*[st.lists(st.integers(0, 3), max_size=30)] * 2, st.integers(1, 8))
def test_banded_alignment_matches_full_lcs(left, right, stripe_size):
    length = lcs_length(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "STRIPE", stripe_size)
        assert has_common_subsequence(np.array(left), np.array(right), length)
        assert not has_common_subsequence(np.array(left), np.array(right), length + 1)


def test_similarity_depends_on_order_and_repetition_but_not_case_or_punctuation():
    parts = [generate_text(i, 200) for i in range(4)]
    text = " ".join(parts)
    variants = [
        " ".join(parts[::-1]),
        f"{text} {text}",
        text.upper().replace(" ", ", "),
    ]
    word_hashes = [hash_words(doc) for doc in (text, *variants)]
    assert METHOD.merge_classes(word_hashes, np.arange(4)).tolist() == [0, 1, 2, 0]
    base_sketch, *sketches = (
        METHOD.sketch(METHOD.shingles(hashes)) for hashes in word_hashes
    )
    assert [(base_sketch == sketch).mean() > 0.6 for sketch in sketches] == [
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("shared", "own", "others", "linked"),
    [(80, 10, 10, True), (80, 11, 10, False), (80, 20, 0, True), (80, 21, 0, False)],
)
def test_links_texts_with_jaccard_similarity_of_at_least_80_percent(
    shared, own, others, linked
):
    prefix = generate_text("start", shared + 4)
    texts = [
        f"{prefix} {generate_text('one', own)}",
        f"{prefix} {generate_text('other', others)}",
    ]
    classes = METHOD.merge_classes(list(map(hash_words, texts)), np.arange(2))
    assert (classes[0] == classes[1]) == linked


def test_long_texts_are_compared_without_truncation():
    text = generate_text("long", 120_000)
    variants = [
        apply_random_edits(text, 0, 500),
        text[: len(text) * 3 // 4] + generate_text("tail", 30_000),
    ]
    word_hashes = [hash_words(doc) for doc in (text, *variants)]
    assert METHOD.merge_classes(word_hashes, np.arange(3)).tolist() == [0, 0, 2]
    assert np.intersect1d(
        *(METHOD.sketch(METHOD.shingles(hashes)) for hashes in word_hashes[:2])
    ).size


def test_texts_near_threshold_share_a_sketch():
    rng, false_negatives = random.Random(0), 0
    for trial in range(1000):
        text = generate_text(trial, num_words := rng.randrange(30, 300))
        edited_text = apply_random_edits(text, trial, num_words // 28)
        shingles = [METHOD.shingles(hash_words(doc)) for doc in (text, edited_text)]
        false_negatives += not np.intersect1d(*map(METHOD.sketch, shingles)).size
    assert false_negatives <= 2
