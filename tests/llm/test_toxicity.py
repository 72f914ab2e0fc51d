"""Ordinal toxicity grades. The insults are nonsense words made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from idpair.llm.corpus import read_corpus
from idpair.llm.ordinal import SparseMatrix, fit_ordinal
from idpair.llm.toxicity import (
    SeverityModel,
    TrainingConfig,
    fit_severity,
    grade_documents,
    toxicity_grades,
)
from tests.comparison import count_row_occurrences
from tests.llm.corpora import make_df, generate_text


def test_predicts_held_out_labels(spark, large_dir):
    docs_df = read_corpus(spark, large_dir)
    labels_df = read_corpus(spark, large_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    is_held_out = pmod(F.hash("doc_id"), lit(4)) == 0
    model = fit_severity(
        docs_df, labels_df.filter(~is_held_out), TrainingConfig(toxic_grades=2)
    )
    graded_df = grade_documents(docs_df.filter(is_held_out), model).select(
        "doc_id", "toxic"
    )
    confusion = count_row_occurrences(
        graded_df.join(labels_df, "doc_id"), "grade", "toxic"
    )
    assert len(model.thresholds) == 2
    assert (
        confusion[1, True] > 9 * confusion[1, False]
        and confusion[1, True] > 19 * confusion[0, True]
    )


def test_distinguishes_four_grades_without_truncating_long_texts(spark):
    insults = ["", "grok", "grok Snarflord!", "grok snarflords, zubb"]
    rows = [(i, f"{generate_text(i)} {insults[i % 4]}") for i in range(440)]
    labels_df = spark.createDataFrame(
        [(i, i % 4) for i in range(400)], ["doc_id", "grade"]
    )
    model = fit_severity(
        make_df(spark, rows), labels_df, TrainingConfig(max_examples=300)
    )

    held_out_rows = [
        *rows[400:],
        (3, f"{generate_text('long', 20_000)} {(insults[3] + ' ') * 30}"),
    ]
    graded_rows = grade_documents(make_df(spark, held_out_rows), model).collect()
    assert all(
        row.grade == row.doc_id % 4 == round(row.expected_severity)
        for row in graded_rows
    )


def test_binary_labels_are_refined_into_severity_grades(spark):
    insults = ["", "grok", "grok " * 6]
    docs_df = make_df(
        spark, [(i, f"{generate_text(i)} {insults[i % 3]}") for i in range(90)]
    )
    binary_labels = [(i, min(i % 3, 1)) for i in range(90)]
    labels_df = spark.createDataFrame(binary_labels, ["doc_id", "grade"])
    graded_df = grade_documents(
        docs_df, fit_severity(docs_df, labels_df, TrainingConfig(toxic_grades=2))
    )
    assert all(row.grade == row.doc_id % 3 for row in graded_df.collect())


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40_000, 3)) * (rng.random((40_000, 3)) < 0.5)
    weights, thresholds = [2, -1, 0], [-1, 0.5, 2]
    grades = np.searchsorted(thresholds, matrix @ weights + rng.logistic(size=40_000))
    features = SparseMatrix(*matrix.nonzero(), matrix[matrix.nonzero()], matrix.shape)
    fitted_params = np.concatenate(fit_ordinal(features, grades, ridge=0))
    assert fitted_params == pytest.approx(weights + thresholds, abs=0.1)


def test_every_row_is_graded(spark, any_corpus):
    graded_df = toxicity_grades(spark, any_corpus)
    assert count_row_occurrences(graded_df, "doc_id") == count_row_occurrences(
        read_corpus(spark, any_corpus), "doc_id"
    )
    assert all(
        0 <= row.toxic_probability <= row.expected_severity <= 2
        for row in graded_df.collect()
    )


def test_tied_probabilities_and_single_class_labels_predict_non_toxic(spark):
    docs_df = make_df(spark, [(1, None), (2, "grok")])
    single_class_model = fit_severity(
        docs_df, spark.createDataFrame([(2, 1)], ["doc_id", "grade"])
    )
    for model in (SeverityModel({}, [0.0]), single_class_model):
        assert count_row_occurrences(
            grade_documents(docs_df, model), "toxic", "grade"
        ) == {(False, 0): 2}
