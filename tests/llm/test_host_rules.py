"""Tests for document and host quality rules."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from idpair.llm.host_rules import (
    drop_rejected,
    fit_prior,
    host_quality,
    evaluate_document_quality,
)
from tests.comparison import assert_matches_job_sql, count_row_occurrences
from tests.llm.corpora import make_df, generate_text


def make_host_rows(host, num_good, num_bad):
    texts = [generate_text(seed, 12) for seed in range(num_good)] + ["junk"] * num_bad
    return [(doc_id, text, host) for doc_id, text in enumerate(texts)]


def test_host_quality_matches_reference_sql(spark, any_corpus):
    assert_matches_job_sql(host_quality(spark, any_corpus), host_quality, any_corpus)


def test_rejects_low_quality_host_but_not_small_host(spark, as_if_huge):
    rows = (
        make_host_rows("farm", 10, 90)
        + make_host_rows("unlucky", 1, 2)
        + make_host_rows(None, 1, 30)
    )
    rows += [row for host in range(20) for row in make_host_rows(f"site{host}", 19, 1)]
    docs = make_df(spark, rows)
    accepted_docs = drop_rejected(docs)
    host_counts = count_row_occurrences(accepted_docs, "source")
    assert [host_counts[(host,)] for host in ("farm", "unlucky", None, "site0")] == [
        0,
        1,
        1,
        19,
    ]
    assert accepted_docs.dtypes == docs.dtypes and count_row_occurrences(
        accepted_docs
    ) <= count_row_occurrences(docs)


def test_quality_thresholds_are_inclusive(spark):
    repeated = f"{generate_text(1, 5)} and {generate_text(1, 5)}"
    texts = [
        generate_text(0, 9),
        generate_text(0, 10),
        f"{repeated} {generate_text(2, 38)}",
        f"{repeated} {generate_text(2, 39)}",
    ]
    results = (
        evaluate_document_quality(make_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_repeat_words, row.kept) for row in results] == [
        (0, False),
        (0, True),
        (10, False),
        (10, True),
    ]


def test_rejects_text_with_every_word_doubled_despite_no_repeated_ngrams(spark):
    def make_doubled_text(count):
        words = generate_text(0, 12).split()
        return " ".join([f"{word} {word}" for word in words[:count]] + words[count:])

    docs = make_df(spark, [(count, make_doubled_text(count)) for count in (1, 8, 12)])
    results = count_row_occurrences(
        evaluate_document_quality(docs), "n_stutter_words", "base_failed", "kept"
    )
    assert set(results) == {(1, False, True), (8, False, True), (12, False, False)}


def test_repeated_word_count_matches_reference(spark):
    """The longest text has enough distinct n-grams to cause collisions on half of the hash."""

    def count_repeated_words(words):
        ngrams = list(zip(*(words[offset:] for offset in range(5))))
        counts = Counter(ngrams)
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return len({start + offset for start in starts for offset in range(5)})

    rng = np.random.default_rng(0)
    cases = [
        (vocab_size, length) for vocab_size in (1, 2, 3) for length in range(40)
    ] + [(60, 300_000)]
    texts = [
        list(map(str, rng.integers(vocab_size, size=length)))
        for vocab_size, length in cases
    ]
    results = evaluate_document_quality(make_df(spark, enumerate(map(" ".join, texts))))
    assert count_row_occurrences(results, "doc_id", "n_repeat_words") == Counter(
        enumerate(map(count_repeated_words, texts))
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    documents = rng.integers(1, 60, 5000)
    failures = rng.binomial(documents, rng.beta(2, 8, 5000))
    hosts = pa.table({"documents": documents, "failures": failures})
    prior = fit_prior(spark.createDataFrame(hosts))
    assert (prior.rate, prior.documents) == pytest.approx((0.2, 10), rel=0.1)
