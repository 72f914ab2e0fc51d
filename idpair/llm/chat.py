"""Format conversations for training so that every turn round-trips exactly.

Each turn is rendered, parsed and compared with its source. Escaping escalates until the two match:
first no escaping, then the template's control strings, then the escape character as well. Ordinary
text therefore stays unchanged, and no text can inject or terminate a turn.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    element_at,
    exists,
    floor,
    forall,
    format_string,
    isnotnull,
    isnull,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from idpair.llm.expressions import let, coalesce_empty

ESCAPE = "&"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``.

    Each of the three delimiters starts with one of the ``controls``, which must not appear
    unescaped in a role or text. A control string is escaped by replacing its first character with
    a numeric entity, such as ``&#60;`` for ``<``.
    """

    opening: str = "<s>[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        markers = (self.opening, self.separator, self.closing)
        if len(set(markers)) < 3 or not all(
            marker.startswith(self.controls) for marker in markers
        ):
            raise ValueError(
                "the three marks must differ and each begin with a control string"
            )
        if any(
            not control or control[0] in "&#;0123456789" for control in self.controls
        ):
            raise ValueError(
                "a control string must not begin with a character of an entity"
            )

    def render(self, turn: Column) -> Column:
        """Render a struct of ``role`` and ``text`` without escaping."""
        opening, separator, closing = map(
            lit, (self.opening, self.separator, self.closing)
        )
        return concat(opening, turn["role"], separator, turn["text"], closing)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into unescaped turns, or return null if it is malformed."""

        def parse_segments(segments: Column) -> Column:
            turns = transform(
                F.slice(segments, 1, F.size(segments) - 1), self._parse_turn
            )
            is_terminated = element_at(segments, -1) == ""
            return let(
                turns, lambda arr: when(is_terminated & forall(arr, isnotnull), arr)
            )

        return let(split(formatted, re.escape(self.closing)), parse_segments)

    def make_safe(self, turn: Column) -> Column:
        """Return the least escaped form of a turn that survives a render/parse round trip."""
        controls_escaped = _map_turn_fields(
            turn, lambda col: _escape(col, self.controls)
        )
        fully_escaped = _map_turn_fields(
            turn, lambda col: _escape(col, (ESCAPE, *self.controls))
        )

        def check_round_trip(candidate: Column) -> Column:
            return when(self.parse(self.render(candidate)) == array(turn), candidate)

        candidates = (
            let(col, check_round_trip)
            for col in (turn, controls_escaped, fully_escaped)
        )
        return coalesce(*candidates, raise_error("the template cannot hold this turn"))

    def unescape(self, text: Column) -> Column:
        """Restore the original value of an escaped role or text."""
        for character in dict.fromkeys(
            [*(control[0] for control in self.controls), ESCAPE]
        ):
            text = replace(text, lit(_to_char_entity(character)), lit(character))
        return text

    def _parse_turn(self, segment: Column) -> Column:
        control_regex = "|".join(map(re.escape, self.controls))

        def build_turn(parts: Column) -> Column:
            is_valid = (F.size(parts) == 2) & ~exists(
                parts, lambda col: col.rlike(control_regex)
            )
            turn = struct(parts[0].alias("role"), parts[1].alias("text"))
            return when(
                segment.startswith(self.opening) & is_valid,
                _map_turn_fields(turn, self.unescape),
            )

        body = substr(segment, lit(len(self.opening) + 1))
        return let(split(body, re.escape(self.separator), 2), build_turn)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Return ``conv_id``, ``turn``, the escaped role and text as ``safe``, and a ``trained`` flag.

    A null role or text is treated as empty. Turns are validated row by row, so there is no shuffle.
    """
    raw_turn = struct(
        coalesce_empty("role").alias("role"), coalesce_empty("text").alias("text")
    )
    return turns.select(
        "conv_id",
        "turn",
        let(raw_turn, template.make_safe).alias("safe"),
        F.col("role").eqNullSafe(trained_role).alias("trained"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Return one row per ``conv_id`` with its ``formatted`` text and ``loss_spans`` to train on.

    Each span covers the text of one ``trained_role`` turn and has a zero-based ``start`` and a
    ``length``, both given in code points and in UTF-8 bytes.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns, rows with a null id form one conversation, and empty input gives empty
    output. Each conversation is aggregated into a single value, so it must fit in one task; use
    ``format_in_parts`` for larger ones. Extra columns are ignored regardless of their names.
    """
    return _assemble_turns(
        format_turns(turns, template, trained_role), ["conv_id"], template
    )


def format_in_parts(
    turns: DataFrame,
    turns_per_part: int,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Like ``format_conversations``, with one row per ``part`` of ``turns_per_part`` turn numbers.

    Parts are distributed across tasks, so a conversation can be of any length. Each part can be
    parsed independently, and its span offsets are relative to its own start. Concatenating the
    parts in order, with the null part (unnumbered turns) last, gives the full conversation text.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    part = floor(F.col("turn") / turns_per_part)
    escaped_df = format_turns(turns, template, trained_role).withColumn("part", part)
    return _assemble_turns(escaped_df, ["conv_id", "part"], template)


def _assemble_turns(
    escaped_df: DataFrame, keys: list[str], template: ChatTemplate
) -> DataFrame:
    rendered = template.render(F.col("safe"))
    sort_cols = [isnull("turn"), F.col("turn"), F.col("safe")]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span_fields = []
    for prefix, size in (("", F.length), ("byte_", octet_length)):
        length = size(F.col("safe.text")).cast("long")
        start = (
            F.sum(size(rendered)).over(running_window)
            - size(lit(template.closing))
            - length
        )
        span_fields += [start.alias(f"{prefix}start"), length.alias(f"{prefix}length")]

    spans_df = escaped_df.withColumn("span", struct(*span_fields))
    ordered = sort_array(
        collect_list(struct("span", "trained", rendered.alias("written")))
    )
    return (
        spans_df.groupBy(*keys)
        .agg(ordered.alias("turns"))
        .select(
            *keys,
            array_join("turns.written", "").alias("formatted"),
            F.filter("turns", lambda turn: turn["trained"])["span"].alias("loss_spans"),
        )
    )


def summarize_formatted_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums of the turns and loss text in each formatted conversation.

    These use only the formatted text and its spans, so they can be reconciled against the source.
    """

    def extract_loss_text(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = substring(encoded, span["byte_start"] + 1, span["byte_length"])
            return template.unescape(span_bytes.cast("string"))

        return array_join(transform("loss_spans", extract_span), "")

    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return conversations.select(
        "conv_id",
        "formatted",
        template.parse(F.col("formatted")).alias("turns"),
        let(F.col("formatted").cast("binary"), extract_loss_text).alias("loss"),
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _map_turn_fields(turn: Column, func: Callable[[Column], Column]) -> Column:
    return struct(func(turn["role"]).alias("role"), func(turn["text"]).alias("text"))


def _escape(text: Column, targets: Iterable[str]) -> Column:
    for target in targets:
        text = regexp_replace(
            text, f"(?s)(?={re.escape(target)}).", _to_char_entity(target[0])
        )
    return text


def _to_char_entity(character: str) -> str:
    return f"{ESCAPE}#{ord(character)};"
