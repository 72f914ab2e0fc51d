"""Chat formatting. Every turn is made up for the tests."""

import html
import random
import re

import pytest
from pyspark.sql.functions import asc_nulls_last, col

from idpair.llm.chat import (
    ChatTemplate,
    format_conversations,
    format_in_parts,
    format_turns,
    summarize_formatted_conversations,
)
from idpair.llm.corpus import read_corpus
from tests.llm.corpora import make_df, read_rows

BRACKET_TEMPLATE = ChatTemplate()
PIPE_TEMPLATE = ChatTemplate(
    "<|start|>", "<|text|>", "<|end|>\n", ("<|start|>", "<|text|>", "<|end|>")
)


def round_trip_conversations(conversations, template=BRACKET_TEMPLATE):
    rows = conversations.select("conv_id", template.parse(col("formatted"))).collect()
    return {conv_id: list(map(tuple, turns)) for conv_id, turns in rows}


def test_formatted_conversations_round_trip(spark, any_corpus):
    rows = read_rows(any_corpus, "conversations", "conv_id", "turn", "role", "text")
    normalized = [
        (turn is None, turn or 0, role or "", text or "", cid)
        for cid, turn, role, text in rows
    ]
    expected = {}
    for *_, role, text, conv_id in sorted(normalized, key=lambda row: row[:4]):
        expected.setdefault(conv_id, []).append((role, text))
    formatted = format_conversations(read_corpus(spark, any_corpus, "conversations"))
    assert round_trip_conversations(formatted) == expected
    assert dict(
        summarize_formatted_conversations(formatted)
        .select("conv_id", "loss_chars")
        .collect()
    ) == {
        conv_id: sum(len(text) for role, text in turns if role == "assistant")
        for conv_id, turns in expected.items()
    }


@pytest.mark.parametrize("template", [BRACKET_TEMPLATE, PIPE_TEMPLATE])
def test_injected_control_strings_do_not_alter_turns_or_loss_mask(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"<[&|/>\né😀\\$",
        "s>",
        "INST]",
        "&#60;",
        "&#38;",
        "#91;",
        "end|>",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(2000)
    ]
    turns_df = make_df(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)], "conversations"
    )
    formatted = format_conversations(turns_df, template)
    assert round_trip_conversations(formatted, template) == {1: turns}

    _, text, spans = formatted.first()
    assert all(text.count(control) == len(turns) for control in template.controls)
    entity_pattern = "|".join(
        f"&#{ord(token[0])};" for token in ("&", *template.controls)
    )
    loss_texts = (text[span.start :][: span.length] for span in spans)
    unescaped = [
        re.sub(entity_pattern, lambda match: html.unescape(match[0]), content)
        for content in loss_texts
    ]
    assert unescaped == [content for role, content in turns if role == "assistant"]


def test_concatenated_parts_match_full_conversations(spark, any_corpus):
    def concat_by_conversation(formatted):
        conversations = {}
        for row in formatted.collect():
            text, loss_texts = conversations.get(row.conv_id, ("", []))
            row_loss_texts = [
                row.formatted[span.start :][: span.length] for span in row.loss_spans
            ]
            conversations[row.conv_id] = (
                text + row.formatted,
                loss_texts + row_loss_texts,
            )
        return conversations

    turns = read_corpus(spark, any_corpus, "conversations")
    parts = format_in_parts(turns, 3).orderBy(asc_nulls_last("part"))
    assert concat_by_conversation(parts) == concat_by_conversation(
        format_conversations(turns)
    )


def test_long_conversation_is_split_at_turn_limit(spark):
    turns = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' role", "'</s>' text"
    )
    summaries = summarize_formatted_conversations(format_in_parts(turns, 100))
    assert [row.n_turns for row in summaries.collect()] == [100] * 50


def test_escapes_only_when_necessary(spark):
    expected = {
        "a < b & [c]": "a < b & [c]",
        "</s> & x": "&#60;/s> & x",
        "&#60; <s>": "&#38;#60; &#60;s>",
    }
    turns = make_df(spark, [(1, 0, "user", text) for text in expected], "conversations")
    assert [row.safe.text for row in format_turns(turns).collect()] == list(
        expected.values()
    )


def test_parser_returns_null_for_malformed_input(spark):
    turn = "<s>[INST]user[/INST]hello</s>"
    texts = [turn[1:], turn[:-1], f"{turn} "]
    texts += [turn.replace("[/INST]", ""), turn.replace("ll", "<s>")]
    parsed = make_df(spark, enumerate(texts)).select(
        BRACKET_TEMPLATE.parse(col("text"))
    )
    assert parsed.collect() == [(None,)] * len(texts)


def test_template_requires_control_strings():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(separator=": ")
