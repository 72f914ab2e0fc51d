"""Detect benchmark contamination in documents by n-gram overlap.

Every 10-word n-gram of the benchmark items is added to an Aho-Corasick automaton, which scans each
document once regardless of the number of items. Items and documents are normalised the same way:
A to Z are lowercased, and non-alphanumeric ASCII characters are treated as word separators.
"""

import math
import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    explode,
    lit,
    pmod,
    regexp_count,
    sha2,
    size,
    struct,
    xxhash64,
)

from idpair.llm.batches import broadcast_model, make_text_udf
from idpair.llm.corpus import read_corpus
from idpair.llm.expressions import coalesce_empty
from idpair.storage.workspace import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10

# An automaton uses about 3 kB of memory per benchmark word in every Python worker.
AUTOMATON_WORDS = 200_000

_MATCHES_SCHEMA = (
    "struct<n_words: long, item_ids: array<string>,"
    " spans: array<struct<first_word: long, words: long, start: long, end: long>>>"
)
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class Benchmark:
    """A table of ``items`` with an ``item_id`` and text columns, such as a question and an answer.

    Each of the ``fields`` is matched independently, and a text shorter than ``window_words`` must
    match in full. If the items total more than ``automaton_words`` words, they are sharded across
    several automata, each of which costs one pass over the documents.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window_words: int = WINDOW_WORDS
    automaton_words: int = AUTOMATON_WORDS


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return ``n_words``, the matched ``item_ids`` and their ``spans`` for each row of ``docs``.

    A span is a maximal run of matched words. It holds the index of its ``first_word``, its length
    in ``words``, and its ``start`` and ``end`` offsets in code points of the original text. All
    positions are zero-based. Item ids are distinct, sorted strings.

    Null document or item text is treated as empty. An item with a null id contributes spans but is
    omitted from ``item_ids``. Items are deduplicated, documents are not, and texts can be of any
    length. An empty benchmark gives no matches, and empty ``docs`` gives empty output. All items
    that share a matched n-gram are listed. Extra columns are ignored regardless of their names.
    """
    scanned_df = _scan(docs, col("doc_id"), benchmark)
    return scanned_df.select(col("document").alias("doc_id"), "found.*")


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` matches, keeping all columns."""
    scanned_df = _scan(docs, struct("*"), benchmark)
    return scanned_df.filter(size("found.spans") == 0).select("document.*")


@dataclass(frozen=True)
class ContaminationScanner:
    """Searches texts for the n-grams of ``items``, given as ``(item_id, text)`` pairs."""

    items: list[tuple[str | None, str]]
    window_words: int

    def scan(self, text: str, previous: dict | None = None) -> dict:
        """Return one text's ``find_contamination`` result, merged with any ``previous`` result."""
        words = _tokenize_normalized(text)
        ranges, item_ids_by_ngram = self._matches(_join_padded_words(words))
        item_ids = set().union(*item_ids_by_ngram.values()) - {None}
        if previous:
            item_ids.update(previous["item_ids"])
            ranges += [
                (s["first_word"], s["first_word"] + s["words"])
                for s in previous["spans"]
            ]
        offsets = (
            [word.span() for word in re.finditer(WORD_PATTERN, text)] if ranges else []
        )
        spans = [
            (start, stop - start, offsets[start][0], offsets[stop - 1][1])
            for start, stop in _merge_ranges(ranges)
        ]
        return {"n_words": len(words), "item_ids": sorted(item_ids), "spans": spans}

    def _matches(self, padded: str) -> tuple[list[tuple[int, int]], dict[int, set]]:
        """Return the word range of every match and the item ids of each matched n-gram."""
        ranges, item_ids_by_ngram = [], {}
        words_read = position = 0
        for end, (ngram_id, width, item_ids) in (
            self._automaton.iter(padded) if self.items else ()
        ):
            words_read += padded.count(" ", position, end)
            position = end
            ranges.append((words_read - width, words_read))
            item_ids_by_ngram[ngram_id] = item_ids
        return ranges, item_ids_by_ngram

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for item_id, text in self.items:
            words = _tokenize_normalized(text)
            width = min(len(words), self.window_words)
            for start in range(len(words) - width + 1):
                ngram = _join_padded_words(words[start : start + width])
                if ngram not in automaton:
                    automaton.add_word(ngram, (len(automaton), width, set()))
                automaton.get(ngram)[2].add(item_id)
        automaton.make_automaton()
        return automaton


def _scan(docs: DataFrame, document_col: Column, benchmark: Benchmark) -> DataFrame:
    items_df = (
        benchmark.items.select(
            col("item_id").cast("string"),
            explode(array(*benchmark.fields)).alias("text"),
        )
        .withColumn("words", regexp_count("text", lit(WORD_PATTERN)))
        .filter(col("words") > 0)
        .distinct()
    )
    total_words = items_df.agg(F.sum("words")).first()[0] or 1
    n_shards = math.ceil(total_words / benchmark.automaton_words)

    df = docs.select(
        document_col.alias("document"), coalesce_empty("text").alias("text")
    )
    for shard in range(n_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        scanner = ContaminationScanner(
            [r[:2] for r in shard_df.collect()], benchmark.window_words
        )
        df = _with_matches(materialize(df) if shard else df, scanner)
    return df


def _with_matches(df: DataFrame, scanner: ContaminationScanner) -> DataFrame:
    scanner_bc = broadcast_model(df.sparkSession, scanner)
    scan_udf = make_text_udf(
        lambda *values: scanner_bc.value.scan(*values), _MATCHES_SCHEMA
    )
    return df.withColumn("found", scan_udf(*df.drop("document").columns))


def _tokenize_normalized(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _join_padded_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and items that each document shares with the benchmark."""
    benchmark = Benchmark(read_corpus(spark, data_dir, "benchmark"))
    n_matched = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span["words"]
    )
    return find_contamination(read_corpus(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        n_matched.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_matched > 0).alias("contaminated"),
    )
