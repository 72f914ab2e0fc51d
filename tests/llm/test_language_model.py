"""Tests for the suffix-tree language model against a pure-Python reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from idpair.llm import grams, language_model, vocabulary
from idpair.llm.batches import broadcast_model
from idpair.llm.language_model import (
    SuffixTreeConfig,
    fit_language_model,
    language_model_scores,
    score_documents,
)
from idpair.llm.suffix_tree import END_TOKEN, tokenize
from idpair.session import settings
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_df, read_rows
from tests.stages import track_rows_written


def build_reference_scorer(training_texts, min_count=3):
    def extract_ngrams(text):
        tokens = [None, *(text or "").encode().lower().split(), None]
        return [
            (tuple(tokens[max(0, i - 3) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    next_word_counts = defaultdict(Counter)
    for text in training_texts:
        for context, word in extract_ngrams(text):
            for start in range(len(context) + 1):
                next_word_counts[context[start:]][word] += 1
    total_tokens = next_word_counts[()].total()

    @cache
    def fit_node(context):
        context_count = next_word_counts[context].total()
        probs = {
            word: count / context_count
            for word, count in next_word_counts[context].items()
            if count >= min_count
        }
        parent_probs = {word: probability(context[1:], word) for word in probs}
        residual = max(1 - sum(probs.values()), 0)
        parent_residual = 1 - sum(parent_probs.values())
        divergence = sum(
            prob * math.log(prob / parent_probs[word]) for word, prob in probs.items()
        )
        divergence += residual * math.log(residual / parent_residual) if residual else 0
        if (
            probs
            and context_count * divergence >= len(probs) * math.log(total_tokens) / 2
        ):
            return (
                probs,
                residual / parent_residual,
                max(len(probs) / (len(probs) + context_count), 0.01),
            )
        return {}, 1, 1

    def probability(context, word):
        if not context:
            return (next_word_counts[()][word] + 1) / (
                total_tokens + len(next_word_counts[()]) + 1
            )
        (probs, backoff, weight), parent_prob = fit_node(context), probability(
            context[1:], word
        )
        return (1 - weight) * probs.get(
            word, backoff * parent_prob
        ) + weight * parent_prob

    def score(text):
        return (
            len(extract_ngrams(text)),
            sum(word in next_word_counts[()] for _, word in extract_ngrams(text)),
            sum(math.log10(probability((), word)) for _, word in extract_ngrams(text)),
            sum(math.log10(probability(*ngram)) for ngram in extract_ngrams(text)),
        )

    return total_tokens, score


def make_patterned_texts():
    """Generate texts of random letters where the word after "x y" depends on the word before it."""
    rng = random.Random(0)
    phrases = [*"abcdefgh", "a x y p", "b x y q", *(f"rare{i}" for i in range(300))]
    weights = [30] * 10 + [0.2] * 300
    return [
        " ".join(rng.choices(phrases, weights, k=rng.randrange(30))) for _ in range(300)
    ]


def test_scores_match_reference(spark, any_corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    total_tokens, score = build_reference_scorer(
        text for doc_id, text in rows if not is_held_out(doc_id)
    )
    scored = ((doc_id, score(text)) for doc_id, text in rows)
    expected = [
        (doc_id, is_held_out(doc_id), *metrics[:2], total_tokens, *metrics[2:])
        for doc_id, metrics in scored
    ]
    assert_same_rows(language_model_scores(spark, any_corpus).collect(), expected)


def test_rare_words_are_joined_to_their_counts(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 500)
    texts = make_patterned_texts()
    model = fit_language_model(
        make_df(spark, enumerate(texts[50:])), SuffixTreeConfig(min_count=20)
    )
    assert len(model.tree.words) < 20 < model.vocabulary
    _, score = build_reference_scorer(texts[50:], min_count=20)
    expected = [(doc_id, *score(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        score_documents(make_df(spark, enumerate(texts)), model).collect(), expected
    )


def test_learns_passage_at_min_count_in_large_corpus(spark):
    passage = "one seldom quoted passage"
    texts = ["filler " * 100_000] * 31 + [passage] * 3
    model = fit_language_model(make_df(spark, enumerate(texts)))
    _, score = build_reference_scorer(texts)
    scored = score_documents(make_df(spark, [(0, passage)]), model).collect()
    assert_same_rows(scored, [(0, *score(passage))])


@pytest.mark.parametrize("heavy_count", [2, 30])
def test_rare_words_have_contexts_regardless_of_heavy_hitter_threshold(
    spark, as_if_huge, monkeypatch, heavy_count
):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 15)
    monkeypatch.setattr(grams, "HEAVY_COUNT", heavy_count)
    monkeypatch.setattr(grams, "SAMPLED_SHARE", 1.0)
    texts = make_patterned_texts()
    model = fit_language_model(make_df(spark, enumerate(texts[50:])))
    assert {"x", "p", END_TOKEN} & set(model.tree.words.to_pylist()) == {"x"}
    _, score = build_reference_scorer(texts[50:])
    expected = [(doc_id, *score(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        score_documents(make_df(spark, enumerate(texts)), model).collect(), expected
    )


def test_block_count_is_independent_of_shuffle_partitions(spark):
    words = [f"w{i}" for i in range(20_000)]
    texts = make_df(spark, [(0, " ".join(3 * words))]).select("text")
    broadcast_vocab = broadcast_model(
        spark, vocabulary.Vocabulary(pa.array([END_TOKEN, *words]))
    )
    cores = spark.sparkContext.defaultParallelism
    shuffle_settings = {"spark.sql.shuffle.partitions": str(100 * cores)}
    with settings(spark, shuffle_settings), track_rows_written(spark) as rows_per_stage:
        assert grams.count_frequent_ngrams(
            texts, broadcast_vocab, 60_001, width=2, min_count=4
        ).isEmpty()
    assert max(rows_per_stage) < 100 + cores


def test_partial_sums_are_packed_into_one_block_per_bucket():
    row_ids = np.arange(50_000) << 20
    blocks = grams._partition_sums(row_ids, row_ids + 0.5, buckets=7)
    totals = grams._merge_partial_sums(pa.concat_tables([blocks, blocks])).sort_by(
        "row"
    )
    assert len(blocks) == 7
    assert totals.to_pydict() == {
        "row": row_ids.tolist(),
        "weight": (2.0 * row_ids + 1).tolist(),
    }


def test_rare_tokens_are_not_shuffled_individually(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 15)
    texts = make_patterned_texts()
    long_text = "unseen a x y p " * 30_000
    model = fit_language_model(make_df(spark, enumerate(texts)))
    with track_rows_written(spark) as rows_per_stage:
        scored = score_documents(make_df(spark, [(0, long_text)]), model).collect()
    assert_same_rows(scored, [(0, *build_reference_scorer(texts)[1](long_text))])
    assert max(rows_per_stage) < 5_000


def test_skips_grouping_for_contexts_with_single_ngram(spark, no_broadcasts):
    num_words = 3_000
    texts = [" ".join(f"w{i}" for i in range(num_words))] * 3
    with track_rows_written(spark) as rows_per_stage:
        model = fit_language_model(make_df(spark, enumerate(texts)))
    scored = score_documents(make_df(spark, [(0, texts[0])]), model).collect()
    assert_same_rows(scored, [(0, *build_reference_scorer(texts)[1](texts[0]))])
    assert sum(rows_per_stage) < 22 * num_words


def test_rare_words_use_unigram_scores_at_depth_zero(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 15)
    texts = make_patterned_texts()
    model = fit_language_model(
        make_df(spark, enumerate(texts[50:])), SuffixTreeConfig(depth=0)
    )
    scores = map(build_reference_scorer(texts[50:])[1], texts)
    expected = [
        (doc_id, *metrics[:3], metrics[2]) for doc_id, metrics in enumerate(scores)
    ]
    assert_same_rows(
        score_documents(make_df(spark, enumerate(texts)), model).collect(), expected
    )


def test_hash_covers_whole_word_and_ignores_adjacent_words():
    words = [
        "x" * prefix_len + "é" + "x" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    hashes = vocabulary.hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert (
        vocabulary.hash_words(pa.array(["other", *words[::-1]])[1:]).tolist()
        == hashes[::-1]
    )


def test_vocabulary_handles_hash_collisions(monkeypatch):
    def hash_by_length(words):
        return np.array([len(word) for word in words.to_pylist()])

    monkeypatch.setattr(vocabulary, "hash_words", hash_by_length)
    vocab = vocabulary.Vocabulary(pa.array(["a", "b", END_TOKEN]))
    word_ids, rare_words = vocab.number(tokenize(pa.array(["a b c a"])))
    assert word_ids.tolist() == [
        0,
        vocabulary.RARE_WORD_ID,
        vocabulary.RARE_WORD_ID,
        0,
        2,
    ]
    assert rare_words.to_pylist() == ["b", "c"]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out = (
        language_model_scores(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert sum(row.score > row.base_score for row in held_out) > 0.85 * len(held_out)


def test_context_length_adapts_and_probabilities_sum_to_one(spark):
    model = fit_language_model(make_df(spark, enumerate(make_patterned_texts())))
    tree = model.tree
    words = model.tree.words.to_pylist()
    counts = dict(model.word_counts.collect())
    unigram_probs = np.array([counts[word] + 1 for word in words] + [1])
    unigram_probs = unigram_probs / (model.tokens + model.vocabulary + 1)
    lifts = {
        row.gram: row.lift for level in tree.levels for row in level.grams.collect()
    }
    backoff_lifts = dict(
        row for level in tree.levels for row in level.contexts.collect()
    )

    def predict_probs(context):
        history = [END_TOKEN, *context.split()]
        suffixes = [" ".join(history[start:]) for start in range(len(history))]
        total_lifts = [
            sum(
                lifts.get(f"{suffix} {word}", backoff_lifts.get(suffix, 0))
                for suffix in suffixes
            )
            for word in [*words, "unseen"]
        ]
        return unigram_probs * 10.0 ** np.array(total_lifts)

    for context in ("", "a", "c d", "a x y", "unseen x y"):
        assert predict_probs(context).sum() == pytest.approx(1)
    assert (
        predict_probs("a x y")[words.index("p")]
        > 0.95
        > predict_probs("x y")[words.index("p")]
    )
    assert predict_probs("c d e").tolist() == predict_probs("unseen e").tolist()
