"""Tests for benchmark contamination detection."""

from idpair.llm.decontamination import (
    Benchmark,
    ContaminationScanner,
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
)
from tests.comparison import assert_matches_job_sql
from tests.llm.corpora import make_df, generate_text


def test_benchmark_overlap_matches_reference_sql(spark, any_corpus):
    assert_matches_job_sql(
        benchmark_overlap(spark, any_corpus), benchmark_overlap, any_corpus
    )


def test_span_offsets_refer_to_original_text():
    scanner = ContaminationScanner(
        [("a", "one twö three four"), ("b", "four five"), ("c", "ten")], 3
    )
    text = "😀 ... ONE,  twö\nThree-four five! often (ten)"
    matches = scanner.scan(text)
    assert matches["item_ids"] == ["a", "b", "c"]
    assert [
        (first_word, num_words, text[start:end])
        for first_word, num_words, start, end in matches["spans"]
    ] == [
        (1, 5, "ONE,  twö\nThree-four five"),
        (7, 1, "ten"),
    ]


def test_sharded_benchmark_matches_single_automaton(spark):
    rows = [
        (item_id, generate_text(("q", item_id), 15), generate_text(("a", item_id), 4))
        for item_id in range(6)
    ]
    items = spark.createDataFrame(rows, ["item_id", "question", "answer"])
    texts = [
        " ".join(row[1] for row in rows),
        f"{generate_text(0)} {rows[2][2]}",
        generate_text(1),
        None,
    ]
    docs = make_df(spark, enumerate(texts))
    unsharded, sharded = (
        Benchmark(items, ("question", "answer"), automaton_words=n) for n in (200, 40)
    )

    matches = find_contamination(docs, unsharded).collect()
    assert [len(row.item_ids) for row in matches] == [6, 1, 0, 0]
    assert find_contamination(docs, sharded).orderBy("doc_id").collect() == matches
    assert drop_contaminated(docs, unsharded).collect() == docs.collect()[2:]
