"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, create_map, lit, struct

import corpus_pipeline
from idpair.llm.corpus import read_corpus
from idpair.llm.pseudonyms import SECRET_CONF_KEY
from idpair.session import settings
from tests.comparison import count_row_occurrences
from tests.llm.corpora import make_df, generate_text


@pytest.fixture(autouse=True)
def secret(spark):
    with settings(spark, {SECRET_CONF_KEY: "made up for the tests"}):
        yield


@pytest.mark.parametrize(
    ("name", "removed_or_changed"),
    [
        ("quality_rules", [None, 1, 2, 3, 6, 7, 11]),
        ("near_dedup", [None, None, 2, 4, 20]),
        ("decontamination", [5, 8, 21]),
        ("pii", [8]),
    ],
)
def test_stage_removes_or_changes_only_expected_rows(
    spark, odd_corpus, name, removed_or_changed
):
    docs_df = read_corpus(spark, odd_corpus)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    assert result_df.dtypes == docs_df.dtypes
    missing_rows = count_row_occurrences(docs_df) - count_row_occurrences(result_df)
    assert Counter(row[0] for row in missing_rows.elements()) == Counter(
        removed_or_changed
    )


@pytest.mark.parametrize(
    "name", ["quality_rules", "near_dedup", "decontamination", "pii"]
)
def test_columns_of_any_name_and_type_pass_through(spark, odd_corpus, as_if_huge, name):
    extra_columns = {
        "meta": create_map(lit("id"), "doc_id"),
        "crawl.date `raw`": lit("x"),
        "DOCUMENT": array(struct("text")),
        "nothing": lit(None),
    }
    docs_df = make_df(
        spark, [(i, generate_text(i), "site") for i in range(4)]
    ).withColumns(extra_columns)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    assert result_df.dtypes == docs_df.dtypes
    assert result_df.orderBy("doc_id").collect() == docs_df.collect()


@pytest.mark.parametrize("name", ["quality_rules", "pii"])
def test_native_stages_avoid_python_udfs_and_shuffles(spark, small_dir, capsys, name):
    dict(corpus_pipeline.STAGES)[name](
        spark, read_corpus(spark, small_dir), small_dir
    ).explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "hashpartitioning")
        if operator in plan
    ]


def test_packs_documents_that_pass_all_stages(spark, odd_corpus):
    first_chunks = corpus_pipeline.run(spark, odd_corpus).where("start = 0").collect()
    expected_ids = [None, 4, 4, 9, 10, *range(22, 50)]
    assert Counter(row.doc_id for row in first_chunks) == Counter(expected_ids)


def test_empty_corpus_produces_no_chunks(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
