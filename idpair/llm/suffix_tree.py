"""A probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

The root is the unigram distribution. Every other node is a *context* of one or more words. It
stores explicit probabilities for frequent next words and otherwise backs off proportionally to its
parent, the context without its first word. A context is retained only if its next-word
distribution diverges significantly from its parent's.

The tree is stored as DataFrames, one ``Level`` per depth. An *n-gram* (the ``gram`` column) is a
context plus the next word. Both are represented as space-separated words.
"""

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    log,
    log10,
    substring_index,
    when,
)

from idpair.functions.columns import coalesce_zero
from idpair.operators.joins import lookup_join
from idpair.storage.workspace import materialize

# End-of-text marker, also the context of a text's first word. Cannot collide with lowercased words.
END_TOKEN = "END"

# Minimum interpolation weight of the parent, no matter how frequent the context is.
MIN_PARENT_WEIGHT = 0.01


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split each text on ASCII whitespace and append ``END_TOKEN``."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


@dataclass(frozen=True)
class Level:
    """The frequent n-grams (``grams``) of one length and their retained ``contexts``.

    Each ``gram`` has the ``probability`` of its last word and a ``lift``: log10 of the factor by
    which its context scales that probability. A ``context``'s ``other_lift`` applies to all words
    without an n-gram, and is repeated on each n-gram row. Both lifts are 0 for pruned contexts.
    """

    grams: DataFrame
    contexts: DataFrame


@dataclass(frozen=True)
class SuffixTree:
    """A vocabulary of common ``words``, most frequent first, and one level per context length."""

    words: pa.Array
    levels: tuple[Level, ...]

    def weights(self) -> DataFrame:
        """Return the weight that each occurrence of a ``gram`` contributes to a text's lift.

        A context contributes its ``other_lift``, and an n-gram replaces that with its own ``lift``.
        An n-gram may have two rows, and single-word contexts count as n-grams here.
        """
        lift_delta = (col("lift") - col("other_lift")).alias("weight")
        weights = (
            level.grams.select("gram", lift_delta).union(level.contexts)
            for level in self.levels
        )
        return reduce(DataFrame.union, weights).filter(col("weight") != 0)


def build_levels(
    unigrams: DataFrame, frequent_ngrams: DataFrame, depth: int, min_divergence: float
) -> tuple[Level, ...]:
    """Build the levels from ``frequent_ngrams``, which has the ``count_frequent_ngrams`` schema.

    ``unigrams`` has every word as a ``gram`` with its ``count`` and ``probability``. An n-gram that
    is the only one in its context has all of its statistics, so it skips the aggregation and join.
    """
    levels = []
    context_counts = unigrams
    probabilities = unigrams
    for context_length in range(1, depth + 1):
        parents = probabilities.select(
            col("gram").alias("shorter"), col("probability").alias("expected")
        )
        ngram_counts = frequent_ngrams.filter(col("length") == context_length + 1)
        suffix = substring_index("gram", " ", -context_length).alias("shorter")
        ngrams = ngram_counts.select("gram", "count", "seen", "alone", suffix)
        ngrams = materialize(
            lookup_join(ngrams, [parents], ["shorter"], "inner").drop("shorter")
        )
        ngrams = ngrams.withColumn(
            "context", substring_index("gram", " ", context_length)
        )

        sole_ngrams = _with_interpolation_weights(
            ngrams.filter("alone").withColumns(_context_sum_terms()), min_divergence
        )
        sibling_ngrams = ngrams.filter(~col("alone"))
        contexts = materialize(
            _select_retained_contexts(
                _with_interpolation_weights(
                    _aggregate_by_context(sibling_ngrams, context_counts),
                    min_divergence,
                )
            )
        )
        sibling_ngrams = lookup_join(
            sibling_ngrams.drop("seen", "alone"), [contexts], ["context"]
        )
        probabilities = _compute_ngram_probabilities(sibling_ngrams).union(
            _compute_ngram_probabilities(sole_ngrams)
        )
        contexts = contexts.union(_select_retained_contexts(sole_ngrams)).select(
            "context", "other_lift"
        )
        levels.append(Level(probabilities, contexts))
        context_counts = ngram_counts.filter("heavy")
    return tuple(levels)


def _context_sum_terms() -> dict[str, Column]:
    """Return an n-gram's contribution to each per-context sum."""
    count = col("count")
    expected = col("expected")
    return {
        "variety": lit(1),
        "covered": count,
        "expected_share": expected,
        "log_ratios": count * log(count / expected),
    }


def _aggregate_by_context(ngrams: DataFrame, context_counts: DataFrame) -> DataFrame:
    """Aggregate n-grams by context, filling null ``seen`` counts from ``context_counts``."""
    sums = (F.sum(term).alias(name) for name, term in _context_sum_terms().items())
    return (
        ngrams.groupBy("context")
        .agg(F.max("seen").alias("seen"), *sums)
        .join(
            context_counts.select(col("gram").alias("context"), "count"),
            "context",
            "left",
        )
        .withColumn("seen", coalesce("seen", "count"))
    )


def _with_interpolation_weights(
    context_stats: DataFrame, min_divergence: float
) -> DataFrame:
    """Add each context's interpolation weight and backoff lift, or nulls if it is pruned.

    A context is retained if its Kullback-Leibler divergence from its parent, summed over its
    occurrences, is at least ``min_divergence`` per added probability. Its counts are interpolated
    with the parent's distribution, whose weight grows with next-word diversity (Witten-Bell).
    """
    total = col("seen")
    num_successors = col("variety")
    backoff_count = total - col("covered")
    backoff_ratio = (
        backoff_count / total / greatest(1 - col("expected_share"), lit(math.ulp(1)))
    )
    divergence = col("log_ratios") - col("covered") * log(total)
    divergence += when(backoff_count > 0, backoff_count * log(backoff_ratio)).otherwise(
        0
    )
    context_weight = 1 - greatest(
        num_successors / (num_successors + total), lit(MIN_PARENT_WEIGHT)
    )
    context_stats = context_stats.withColumn(
        "own_weight",
        when(divergence >= min_divergence * num_successors, context_weight),
    )
    return context_stats.withColumn(
        "other_lift", log10(1 + col("own_weight") * (backoff_ratio - 1))
    )


def _select_retained_contexts(contexts: DataFrame) -> DataFrame:
    retained = contexts.filter(isnotnull("own_weight"))
    return retained.select("context", "seen", "own_weight", "other_lift")


def _compute_ngram_probabilities(ngrams: DataFrame) -> DataFrame:
    ratio = col("count") / col("seen") / col("expected")
    factor = 1 + coalesce_zero(col("own_weight") * (ratio - 1))
    return ngrams.select(
        "gram",
        (col("expected") * factor).alias("probability"),
        log10(factor).alias("lift"),
        coalesce_zero("other_lift").alias("other_lift"),
    )
