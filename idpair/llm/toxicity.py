"""Document toxicity grading with ordinal regression on bag-of-words features.

A text's *terms* are its lowercased words plus the stems of longer words, which helps the model
generalise across word forms. Spark selects the terms associated with toxic examples, a
cumulative-link model is fitted to a bounded sample, and scoring takes one pass with no shuffle.
"""

import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from idpair.llm.batches import broadcast_model, make_text_udf
from idpair.llm.corpus import read_corpus
from idpair.llm.expressions import coalesce_empty
from idpair.llm.ordinal import SparseMatrix, fit_ordinal
from idpair.storage.workspace import materialize

STEM_BYTES = 6

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id. The
    model keeps at most ``max_terms`` terms, each with a G-statistic of at least ``min_evidence``.
    Binary labels can be refined into ``toxic_grades`` grades above 0 by bucketing the toxic
    examples into quantiles of their score from an initial binary fit.
    """

    max_examples: int = 30_000
    max_terms: int = 4096
    min_evidence: float = 10.83
    ridge: float = 0.1
    toxic_grades: int | None = None


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with term ``weights`` and ascending ``thresholds`` between grades."""

    weights: dict[bytes, float]
    thresholds: list[float]

    def score(self, text: str) -> float:
        """Return the text's linear score, on the same scale as the thresholds."""
        features = compute_term_features(text, self.weights)
        return float(
            sum(self.weights[term] * value for term, value in features.items())
        )


def fit_severity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model to ``labels``, which map ``doc_id`` to a ``grade`` from 0 (non-toxic) upwards.

    Labels with a null id or grade are ignored. Examples are deduplicated by id and by text, keeping
    the highest grade. Unless both toxic and non-toxic examples are present, the model predicts
    non-toxic for every document.
    """
    examples = _sample_training_examples(docs, labels, config.max_examples)
    total_count, toxic_count = examples.agg(
        F.count("*"), count_if(col("grade") > 0)
    ).first()
    if not 0 < toxic_count < total_count:
        return SeverityModel({}, [])
    terms = _select_discriminative_terms(examples, toxic_count / total_count, config)
    features, grades = _collect_features(examples, terms)
    if config.toxic_grades:
        weights, _ = fit_ordinal(features, np.minimum(grades, 1), config.ridge)
        grades = _refine_grades(grades, features.times(weights), config.toxic_grades)
    weights, thresholds = fit_ordinal(features, grades, config.ridge)
    return SeverityModel(dict(zip(terms, weights.tolist())), thresholds.tolist())


def grade_documents(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Predict a ``toxic`` flag, toxicity probability and severity for each row of ``docs``.

    ``grade`` is the median and ``expected_severity`` the mean of the predicted grade distribution.
    Ties go to the lower grade. Null text is treated as empty, text is never truncated, duplicate
    rows are preserved, and empty input gives empty output. Extra columns are ignored regardless of
    their names.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    score_udf = make_text_udf(lambda text: model_broadcast.value.score(text), "double")
    tail_probs = [
        1 / (1 + exp(threshold - col("score"))) for threshold in model.thresholds
    ]
    grade = sum(((prob > 0.5).cast("int") for prob in tail_probs), lit(0))
    return docs.select(
        "doc_id", score_udf(coalesce_empty("text")).alias("score")
    ).select(
        "doc_id",
        (grade > 0).alias("toxic"),
        (tail_probs[0] if tail_probs else lit(0.0)).alias("toxic_probability"),
        grade.alias("grade"),
        sum(tail_probs, lit(0.0)).alias("expected_severity"),
    )


def compute_term_features(
    text: str, vocabulary: Mapping[bytes, object]
) -> dict[bytes, float]:
    """Return the feature value of each term in the text that is in ``vocabulary``.

    Values are square-root term frequencies with weak length normalisation, so a long text neither
    dilutes an abusive passage nor accumulates a high score by chance.
    """
    terms = _extract_terms(text)
    scale = (1 + len(terms) / 200) ** -0.25
    counts = Counter(filter(vocabulary.__contains__, terms))
    return {term: scale * count**0.5 for term, count in counts.items()}


def _extract_terms(text: str) -> list[bytes]:
    words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    return words + [word[:STEM_BYTES] for word in words if len(word) > STEM_BYTES]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & (col("grade") >= 0))
        .groupBy("doc_id")
        .agg(F.max("grade").cast("long").alias("grade"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    return materialize(
        docs.select("doc_id", coalesce_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )


def _select_discriminative_terms(
    examples: DataFrame, toxic_rate: float, config: TrainingConfig
) -> list[bytes]:
    """Return terms significantly associated with toxic documents, by descending G-statistic."""
    distinct_terms_udf = make_text_udf(
        lambda text: list(set(_extract_terms(text))), "array<binary>"
    )
    total_count = col("total")
    toxic_count = col("toxic")

    def g_component(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, 2 * count * log(count / (total_count * expected_rate))
        ).otherwise(0)

    g_statistic = g_component(toxic_count, toxic_rate) + g_component(
        total_count - toxic_count, 1 - toxic_rate
    )
    top_terms = (
        examples.select("grade", distinct_terms_udf("text").alias("terms"))
        .select("grade", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("total"), count_if(col("grade") > 0).alias("toxic"))
        .filter(
            (toxic_count > total_count * toxic_rate)
            & (g_statistic >= config.min_evidence)
        )
        .select("term", g_statistic.alias("evidence"))
        .orderBy(desc("evidence"), "term")
        .take(config.max_terms)
    )
    return [bytes(row.term) for row in top_terms]


def _collect_features(
    examples: DataFrame, terms: list[bytes]
) -> tuple[SparseMatrix, np.ndarray]:
    term_index = {term: index for index, term in enumerate(terms)}

    def vectorize(text: str) -> list[tuple]:
        return [
            (term_index[term], value)
            for term, value in compute_term_features(text, term_index).items()
        ]

    vectorize_udf = make_text_udf(vectorize, "array<struct<column: int, value: float>>")
    table = examples.select("grade", vectorize_udf("text").alias("cells")).toArrow()
    sparse_rows = table["cells"].combine_chunks()
    coo_arrays = [pc.list_parent_indices(sparse_rows), *sparse_rows.flatten().flatten()]
    features = SparseMatrix(
        *(array.to_numpy() for array in coo_arrays), (table.num_rows, len(terms))
    )
    return features, table["grade"].to_numpy()


def _refine_grades(
    grades: np.ndarray, scores: np.ndarray, toxic_grades: int
) -> np.ndarray:
    quantiles = np.quantile(
        scores[grades > 0], np.arange(1, toxic_grades) / toxic_grades
    )
    return np.where(grades > 0, 1 + np.searchsorted(quantiles, scores), 0)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels and grade every document as non-toxic, mildly or severely toxic."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return grade_documents(
        docs, fit_severity(docs, labels, TrainingConfig(toxic_grades=2))
    )
