"""Replace personal identifiers (PII) in text with format-preserving pseudonyms.

A pseudonym is a keyed permutation of the value, so the mapping is consistent and collision-free
across documents without a lookup table or a shuffle. Anyone with the key can reverse it. The key is
embedded in the query plan, so protect plans and event logs as you would the key itself.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from idpair.llm.corpus import read_corpus
from idpair.llm.expressions import expand_struct, find_all, let, replace_matches
from idpair.llm.feistel import FeistelCipher
from idpair.llm.identifiers import IDENTIFIERS, Identifier

SECRET_CONF_KEY = "spark.idpair.pseudonymSecret"
INSECURE_DEMO_KEY = "not a secret"

_ANY_IDENTIFIER_PATTERN = "|".join(identifier.pattern for identifier in IDENTIFIERS)
_CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{_ANY_IDENTIFIER_PATTERN})(?!\d)"


def replace_identifiers(text: Column, cipher: FeistelCipher) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` replaced, in text order.

    Values that fail validation, such as a card number with a wrong check digit or 30 February, are
    left unchanged. Null text stays null, and texts may be of any length. The inverse cipher
    restores the original, with two exceptions: a date may come back with different leading zeros or
    with its month spelled out, and the pseudonym of a day-first, slash-separated date may be parsed
    as month-first.
    """

    def apply_replacements(replacements: Column) -> Column:
        kinds = F.filter(replacements["kind"], lambda kind: kind.isNotNull())
        replaced = replace_matches(text, _CANDIDATE_PATTERN, replacements["value"])
        return struct(replaced.alias("text"), kinds.alias("kinds"))

    replacements = transform(
        find_all(text, _CANDIDATE_PATTERN),
        lambda value: _pseudonymize_value(value, cipher),
    )
    unchanged = struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    return when(text.rlike("[0-9@]"), let(replacements, apply_replacements)).otherwise(
        unchanged
    )


def pseudonymize_documents(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    """Apply ``replace_identifiers`` to the text of every row in ``docs``, preserving duplicates.

    If present, ``n_chars`` is adjusted by the change in text length. All other columns pass
    through, regardless of name, and empty input yields empty output.
    """
    pseudonymized = docs.select(
        struct("*").alias("document"),
        expand_struct(replace_identifiers(col("text"), cipher)),
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length_delta = coalesce(length("text") - length("document.text"), lit(0))
        document = document.withField("n_chars", col("document.n_chars") + length_delta)
    return pseudonymized.select(document.alias("document")).select("document.*")


def get_session_cipher(spark: SparkSession) -> FeistelCipher:
    """Build a cipher from the session's secret, or warn and fall back to the insecure demo key."""
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if not key:
        warnings.warn(
            f"{SECRET_CONF_KEY} is not set: anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return FeistelCipher(key or INSECURE_DEMO_KEY)


def _pseudonymize_value(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize ``value`` as its first valid ``kind``, or return it as is with a null kind."""

    def try_pseudonymize(identifier: Identifier) -> Column:
        def tag_with_kind(pseudonym: Column) -> Column:
            kind = lit(identifier.kind)
            return when(
                pseudonym.isNotNull(),
                struct(pseudonym.alias("value"), kind.alias("kind")),
            )

        matches_pattern = value.rlike(rf"\A(?:{identifier.pattern})\z")
        return when(
            matches_pattern, let(identifier.pseudonym(value, cipher), tag_with_kind)
        )

    unchanged = struct(value.alias("value"), lit(None).cast("string").alias("kind"))
    return coalesce(*map(try_pseudonymize, IDENTIFIERS), unchanged)


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize every document and report which kinds of identifiers were replaced."""
    replaced = replace_identifiers(col("text"), get_session_cipher(spark))
    pseudonymized = read_corpus(spark, data_dir).select(
        "doc_id", expand_struct(replaced)
    )
    return pseudonymized.withColumn("n_replaced", size("kinds").cast("long"))
