"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are materialized as Parquet in the
shared folder, so losing an executor recomputes at most part of one stage. All stages except the
last preserve the input schema, regardless of column names and types. Every stage processes texts
of any length without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from idpair.llm.corpus import read_corpus
from idpair.llm.decontamination import Benchmark, drop_contaminated
from idpair.llm.host_rules import drop_rejected
from idpair.llm.near_duplicates import drop_near_duplicates
from idpair.llm.packing import pack_documents, load_word_encoder
from idpair.llm.pseudonyms import pseudonymize_documents, get_session_cipher
from idpair.storage.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or empty, fail a quality rule, or come from a rejected host.

    Thresholds are inclusive. A document without a source is evaluated on its text alone, and
    duplicate rows are either all kept or all dropped.
    """
    return drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id in each group.

    Null ids sort last, and ties are broken by the text digest. Null and empty texts count as
    duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Matching uses only the text, so rows with a null id are also
    checked and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, Benchmark(read_corpus(spark, sf_dir, "benchmark")))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms keyed by the session secret, preserving all rows.

    Null and empty texts are unchanged, and duplicate rows get the same pseudonyms.
    """
    return pseudonymize_documents(docs, get_session_cipher(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences of 2,048 tokens.

    Null text is treated as empty. Rows with a null or duplicate id are separate documents.
    ``doc_id`` is the only input column carried over to the chunks.
    """
    return pack_documents(docs, load_word_encoder())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
