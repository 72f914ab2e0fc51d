"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    inline,
    lit,
    regexp_extract_all,
    split,
    transform,
    translate,
    zip_with,
)

from idpair.functions.columns import ColumnOrName


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if used inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns. Unlike with ``.*``, downstream filters do not recompute it."""
    return inline(array(struct_col))


def coalesce_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all(text: ColumnOrName, pattern: str) -> Column:
    """Return all matches of a regular expression, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    parts = split(text, pattern)
    joined = zip_with(
        parts, replacements, lambda part, value: concat_ws("", part, value)
    )
    return array_join(joined, "")
