"""Train a variable-order language model on a corpus and score documents with it.

Spark counts the words and n-grams of all training texts and stores each suffix tree level in tables
that grow with the corpus. Only common words and heavy-hitter n-grams are broadcast, since both sets
are bounded in size. The rest are looked up with joins, which gives the same result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    lit,
    log10,
    monotonically_increasing_id,
    rint,
)

from idpair.functions.columns import coalesce_zero
from idpair.llm.batches import (
    SLICE_BYTES,
    coalesce_batches,
    broadcast_model,
    iter_slices,
)
from idpair.llm.corpus import read_corpus
from idpair.llm.expressions import coalesce_empty
from idpair.llm.grams import (
    ENCODED_TEXT_SCHEMA,
    TextPacker,
    count_frequent_ngrams,
    sum_ngram_weights,
)
from idpair.llm.suffix_tree import SuffixTree, build_levels, tokenize
from idpair.llm.vocabulary import RARE_WORD_ID, Vocabulary
from idpair.session import settings, get_unset_defaults
from idpair.storage.shipping import ship_library
from idpair.storage.workspace import materialize

# A word is common if its frequency is at least 1 / COMMON_WORDS, so at most this many are common.
COMMON_WORDS = 5_000_000

# Multiples of this sum without rounding error, so scores do not depend on task completion order.
WEIGHT_UNIT = 2.0**-38

# N-grams with shared prefixes sort slowly, so let AQE use a hash join when all partitions fit.
HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Depth and pruning settings for a suffix tree.

    Contexts have up to ``depth`` words. An n-gram gets its own probability if it occurs at least
    ``min_count`` times, regardless of corpus size. With a ``penalty`` of 1, the divergence test is
    the Schwarz criterion (BIC).
    """

    depth: int = 3
    min_count: int = 3
    penalty: float = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree with the ``count`` per ``word``, total token count and vocabulary size."""

    tree: SuffixTree
    word_counts: DataFrame
    tokens: int
    vocabulary: int


def fit_language_model(
    docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> LanguageModel:
    """Fit a model on each row's full text. Nulls are treated as empty and duplicates each count."""
    spark = docs.sparkSession
    texts_df = docs.select(coalesce_empty("text").alias("text"))
    word_counts_df = materialize(_count_words(texts_df))
    n_tokens, vocab_size = word_counts_df.agg(
        coalesce_zero(F.sum("count")), count("*")
    ).first()

    common_words = word_counts_df.filter(_is_common(n_tokens)).toArrow()
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = common_words["word"].cast(pa.string()).combine_chunks()
    levels = ()
    if n_tokens and config.depth:
        vocab_bc = broadcast_model(spark, Vocabulary(words))
        ngram_counts = count_frequent_ngrams(
            texts_df, vocab_bc, n_tokens, config.depth + 1, config.min_count
        )
        vocab_bc.unpersist()
        unigrams_df = word_counts_df.filter(col("count") >= config.min_count).select(
            col("word").alias("gram"),
            "count",
            ((col("count") + 1) / (n_tokens + vocab_size + 1)).alias("probability"),
        )
        min_divergence = config.penalty * math.log(n_tokens) / 2
        with settings(spark, get_unset_defaults(spark, HASH_JOIN_CONF)):
            levels = build_levels(
                unigrams_df, ngram_counts, config.depth, min_divergence
            )
    return LanguageModel(
        SuffixTree(words, levels), word_counts_df, n_tokens, vocab_size
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, the in-vocabulary count ``n_known`` and two scores for each row.

    ``score`` is the text's log10 probability under the full tree. ``base_score`` uses only the root
    (unigram) model, with add-one smoothing and all out-of-vocabulary words treated as one word.

    Null text is treated as empty and has only the end-of-text token. Text is never truncated, rows
    with null or duplicate ids are scored separately, and empty input gives empty output. A model
    fitted on empty input scores every text 0. Identical texts get identical scores, and other
    columns are ignored regardless of name.
    """
    spark = docs.sparkSession
    max_order = len(model.tree.levels) + 1
    vocab_bc = broadcast_model(spark, Vocabulary(model.tree.words))
    scores_bc = broadcast_model(spark, _compute_common_word_scores(model))
    partial_df = _score_common_words(docs, vocab_bc, scores_bc, TextPacker(max_order))
    partial_df = materialize(
        partial_df.withColumn("row", monotonically_increasing_id())
    )

    with settings(spark, get_unset_defaults(spark, HASH_JOIN_CONF)):
        ngram_sums_df = sum_ngram_weights(
            partial_df, _build_ngram_weights(model), vocab_bc, max_order
        )
    log_normalizer = math.log10(model.tokens + model.vocabulary + 1)
    base_score = (
        col("common_score")
        + coalesce_zero("rare_score")
        - col("n_tokens") * log_normalizer
    )
    return partial_df.join(ngram_sums_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + coalesce_zero("n_rare").cast("long")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("common_lift") + coalesce_zero("lift")).alias("score"),
    )


def _is_common(n_tokens: int) -> Column:
    return col("count") >= n_tokens / COMMON_WORDS


def _quantize_weight(weight: Column) -> Column:
    return rint(weight / WEIGHT_UNIT) * WEIGHT_UNIT


def _count_words(texts_df: DataFrame) -> DataFrame:
    ship_library(texts_df.sparkSession)

    def count_per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                word_counts = pc.value_counts(
                    tokenize(batch["text"][row_slice]).flatten()
                )
                yield pa.record_batch(word_counts.flatten(), names=["word", "count"])

    def count_per_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slice_counts in coalesce_batches(count_per_slice(batches), 4 * SLICE_BYTES):
            words = slice_counts["word"].dictionary_encode()
            counts = np.bincount(
                words.indices.to_numpy(), slice_counts["count"].to_numpy()
            )
            yield pa.record_batch(
                {"word": words.dictionary, "count": counts.astype(np.int64)}
            )

    partial_counts_df = texts_df.mapInArrow(
        count_per_partition, "word string, count long"
    )
    # Counts are already pre-aggregated, so repartition first to skip Spark's map-side aggregation.
    return (
        partial_counts_df.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _log_count() -> Column:
    return log10(col("count") + 1)


def _compute_common_word_scores(model: LanguageModel) -> list[np.ndarray]:
    """Return each common word's score contributions: its log count and its lift as a context."""
    tree = model.tree
    words_df = model.word_counts.filter(_is_common(model.tokens)).withColumn(
        "log_count", _log_count()
    )
    if tree.levels:
        contexts_df = tree.levels[0].contexts.toDF("word", "lift")
        words_df = words_df.join(contexts_df, "word", "left").withColumn(
            "lift", _quantize_weight(coalesce_zero("lift"))
        )
    else:
        words_df = words_df.withColumn("lift", lit(0.0))
    common_words = words_df.toArrow()
    common_words = common_words.take(
        pc.index_in(tree.words, value_set=common_words["word"])
    )
    return [
        np.append(common_words[name].to_numpy(), 0) for name in ("log_count", "lift")
    ]


def _build_ngram_weights(model: LanguageModel) -> DataFrame:
    """Build the weights that each n-gram or rare word occurrence adds to a document's totals."""
    zero = lit(0.0)
    weights_df = model.word_counts.select(
        col("word").alias("gram"),
        lit(1.0).alias("n_rare"),
        _quantize_weight(_log_count()).alias("rare_score"),
        zero.alias("lift"),
    )
    if not model.tree.levels:
        return weights_df
    lifts_df = model.tree.weights().select(
        "gram", zero, zero, _quantize_weight(col("weight"))
    )
    return weights_df.union(lifts_df)


def _score_common_words(
    docs: DataFrame, words: Broadcast, scores: Broadcast, packer: TextPacker
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                tokens = tokenize(batch["text"][row_slice])
                score_columns = _score_slice(words.value, scores.value, tokens, packer)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], **score_columns}
                )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_common long,"
        f" common_score double, common_lift double, {ENCODED_TEXT_SCHEMA}"
    )
    return docs.select("doc_id", coalesce_empty("text").alias("text")).mapInArrow(
        score_partition, schema
    )


def _score_slice(
    words: Vocabulary,
    scores: list[np.ndarray],
    tokens: pa.ListArray,
    packer: TextPacker,
) -> dict:
    """Score a slice's common words. ``RARE_WORD_ID`` indexes the trailing 0 in both ``scores``."""
    word_ids, rare_words = words.number(tokens)
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    starts = offsets[:-1]
    n_tokens = np.diff(offsets)
    n_rare = np.add.reduceat(word_ids == RARE_WORD_ID, starts, dtype=np.int64)
    log_counts, lifts = scores
    return {
        "n_tokens": n_tokens,
        "n_common": n_tokens - n_rare,
        "common_score": np.add.reduceat(log_counts[word_ids], starts),
        "common_lift": np.add.reduceat(lifts[word_ids], starts),
        **packer.columns(word_ids, rare_words, offsets),
    }


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on six sevenths of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
