"""Document-level and host-level quality filters.

Each document is checked against a few text heuristics. Failures are then aggregated by host, and
all documents from a host with a high failure rate are dropped. Rates are noisy for small hosts, so
each rate is first shrunk towards the mean across hosts using a beta prior fitted to them.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    var_pop,
    when,
    xxhash64,
)

from idpair.llm.corpus import read_corpus
from idpair.llm.expressions import expand_struct, let, coalesce_empty
from idpair.operators.joins import lookup_join
from idpair.storage.workspace import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality metrics and for a host's smoothed failure rate."""

    min_words: int = 10
    max_repeated_words_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_repeated_lines_percent: int = 50
    max_stuttered_words_percent: int = 40
    max_host_failure_rate: float = 0.6


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, with mean ``rate`` and pseudo-count ``documents``."""

    rate: float
    documents: float

    def shrink(self, failure_count: Column, doc_count: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failure_count + self.rate * self.documents) / (
            doc_count + self.documents
        )


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text metrics, host status and a ``kept`` flag for each row of ``docs``.

    ``source`` is a host name or URL. ``base_failed`` flags text that is too short or too
    repetitive. ``failed`` also flags text with too many symbols, duplicate lines, or consecutive
    duplicate words. A document is kept unless it failed or its host is rejected.

    Null text is treated as empty, and is therefore too short. A document without a source is
    evaluated on its text alone. Duplicate rows each count, values exactly at a threshold pass, and
    empty input gives empty output. Text is never truncated, and other columns are ignored
    regardless of name.
    """
    metrics_df = materialize(_compute_quality_metrics(docs, col("doc_id"), rules))
    return _with_host_verdicts(metrics_df, metrics_df, rules).withColumnRenamed(
        "document", "doc_id"
    )


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that ``evaluate_document_quality`` keeps, with all columns unchanged.

    Metrics are computed twice to avoid storing or shuffling the text.
    """
    metrics_df = _compute_quality_metrics(docs, struct("*"), rules)
    hosts_df = docs.select(extract_host(col("source")).alias("host"))
    return (
        _with_host_verdicts(metrics_df, hosts_df, rules)
        .filter("kept")
        .select("document.*")
    )


def extract_host(source: Column) -> Column:
    """Return the lowercase host of a URL or host name without user, port or ``www.``, or null."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(regexp_extract(lower(trim(source)), pattern, 1), lit(""))


def fit_prior(host_counts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures / documents`` by the method of moments.

    The expected sampling variance is subtracted first (Kleinman, 1973).
    """
    failure_rate = col("failures") / col("documents")
    mean, variance, mean_inverse_count = host_counts_df.agg(
        avg(failure_rate), var_pop(failure_rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not variance or mean_inverse_count == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def _compute_quality_metrics(
    docs: DataFrame, document: Column, rules: QualityRules
) -> DataFrame:
    n_words = col("n_words")
    too_short = n_words < rules.min_words
    too_repetitive = (
        100 * col("n_repeat_words") > rules.max_repeated_words_percent * n_words
    )
    excess_symbols = 100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words
    excess_dup_lines = 100 * col(
        "n_dup_lines"
    ) > rules.max_repeated_lines_percent * col("n_lines")
    excess_dup_words = (
        100 * col("n_stutter_words") > rules.max_stuttered_words_percent * n_words
    )
    base_failed = too_short | too_repetitive
    failed = base_failed | excess_symbols | excess_dup_lines | excess_dup_words
    return docs.select(
        document.alias("document"),
        expand_struct(_compute_text_stats(coalesce_empty("text"))),
        extract_host(col("source")).alias("host"),
    ).withColumns({"base_failed": base_failed, "failed": failed})


def _with_host_verdicts(
    metrics_df: DataFrame, keys_df: DataFrame, rules: QualityRules
) -> DataFrame:
    host_counts_df = materialize(
        metrics_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("failed").alias("failures"))
    )
    smoothed_rate = fit_prior(host_counts_df).shrink(col("failures"), col("documents"))
    host_rates_df = host_counts_df.select(
        "host", smoothed_rate.alias("host_failure_rate")
    )
    rejected = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    return lookup_join(metrics_df, [host_rates_df], ["host"], keys_from=keys_df).select(
        *metrics_df.drop("host", "failed").columns,
        (~col("failed") & ~rejected).alias("kept"),
        "failed",
        "host",
        "host_failure_rate",
        rejected.alias("host_rejected"),
    )


def _compute_text_stats(text: Column) -> Column:
    def build_stats(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        consecutive_dups = F.filter(
            words, lambda word, index: word == get(words, index - 1)
        )
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutter_words": size(consecutive_dups),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = array_remove(split(text, WHITESPACE_PATTERN), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(struct(words.alias("words"), lines.alias("lines")), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window (n-gram) that occurs more than once.

    Only windows with a duplicate hash are built as strings and compared, and most texts have none.
    """

    def build_window(start: Column) -> Column:
        text = concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS))
        return struct(text.alias("text"), start.alias("start"))

    def count_from_hashes(hashes: Column) -> Column:
        candidates = transform(_duplicate_hash_positions(hashes), build_window)
        starts = sort_array(
            _find_duplicates_by_key(candidates, lambda window: window["text"])["start"]
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(let(starts, _count_covered_words))

    hashes = let(transform(words, lambda word: xxhash64(word)), _window_hashes)
    return when(size(words) > WINDOW_WORDS, let(hashes, count_from_hashes)).otherwise(0)


def _window_hashes(hashes: Column) -> Column:
    return transform(
        sequence(lit(0), size(hashes) - WINDOW_WORDS),
        lambda start: xxhash64(
            *(hashes[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )


def _duplicate_hash_positions(hashes: Column) -> Column:
    """Return the indices of hashes whose upper 32 bits occur more than once.

    Each index is packed into the lower 32 bits so that it survives sorting.
    """
    keys = transform(
        hashes, lambda hash_value, index: hash_value.bitwiseAND(-(1 << 32)) + index
    )
    duplicates = _find_duplicates_by_key(keys, lambda key: shiftright(key, 32))
    return transform(duplicates, lambda key: key.bitwiseAND((1 << 32) - 1).cast("int"))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values with a duplicate ``key``. Sorting them must make equal keys adjacent."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def matches_neighbour(current: Column, index: Column) -> Column:
            previous = get(sorted_values, index - 1)
            following = get(sorted_values, index + 1)
            return (key(current) == key(previous)) | (key(current) == key(following))

        return F.filter(sorted_values, matches_neighbour)

    return let(sort_array(values), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    span_lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(WINDOW_WORDS)),
    )
    return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on its text quality and its host's failure rate."""
    return evaluate_document_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )
