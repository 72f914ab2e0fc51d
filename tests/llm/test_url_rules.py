"""Tests for URL rules and their token index."""

import random
import re

from idpair.llm.url_rules import index_rules, evaluate_url_rules, url_verdicts
from tests.comparison import assert_matches_job_sql, count_row_occurrences
from tests.llm.corpora import make_df

RULES_SCHEMA = "pattern string, verdict string, priority int, match_case boolean"


def matches_pattern(pattern, url):
    prefix = (
        r"\A([^/?]*\.)?"
        if pattern.startswith("||")
        else r"\A" if pattern[0] == "|" else ""
    )
    wildcards = {"*": ".*", "^": r"(\A|[^a-z0-9]|\Z)"}
    body = "".join(wildcards.get(char, re.escape(char)) for char in pattern.strip("|"))
    return re.search(
        prefix + body + (r"\Z" if pattern[-1] == "|" else ""), url, re.IGNORECASE
    )


def test_verdicts_match_sql_definition(spark, any_corpus):
    assert_matches_job_sql(url_verdicts(spark, any_corpus), url_verdicts, any_corpus)


def test_indexed_lookup_matches_brute_force(spark, as_if_huge):
    rng = random.Random(0)

    def join_random_words(separators, count):
        words = [rng.choice(["ad", "ads", "bad", "go", "x1"]) for _ in range(count)]
        return "".join(word + rng.choice(separators) for word in words)[:-1]

    urls = [
        f"{join_random_words('.-', 2)}/{join_random_words('/=?', 3).title()}"
        for _ in range(300)
    ]
    prefixes = ["", "||", "|", "^", "/"]
    suffixes = ["", "|", "^", "/"]
    patterns = {
        rng.choice(prefixes) + join_random_words("./*^", 3) + rng.choice(suffixes)
        for _ in range(150)
    }
    rules_df = spark.createDataFrame(
        [(pattern, "block", None, None) for pattern in [*patterns, None]], RULES_SCHEMA
    )
    pages_df = make_df(spark, enumerate(f"http://{url}" for url in urls), "pages")

    def find_longest_match(url):
        matches = (pattern for pattern in patterns if matches_pattern(pattern, url))
        return max(matches, key=lambda pattern: (len(pattern), pattern), default=None)

    expected = list(enumerate(map(find_longest_match, urls)))
    assert (
        sorted(
            count_row_occurrences(
                evaluate_url_rules(pages_df, rules_df), "page_id", "pattern"
            ).elements()
        )
        == expected
    )
    assert len({pattern for _, pattern in expected}) > 30


def test_rule_is_indexed_by_rarest_complete_token(spark):
    patterns = ["||shop.example.com/", "||example.com/rare", "track*"]
    rules_df = spark.createDataFrame(
        [(pattern, "block", 0, True) for pattern in patterns], RULES_SCHEMA
    )
    tokens_df = spark.createDataFrame(
        [("com",)] * 3 + [("example",)] * 2 + [("shop",)], ["token"]
    )
    token_by_pattern = dict(
        index_rules(rules_df, tokens_df).select("pattern", "token").collect()
    )
    assert token_by_pattern == dict(zip(patterns, ["shop", "example", ""]))


def test_block_rule_wins_ties_and_wildcards_avoid_catastrophic_backtracking(spark):
    rules = [("/a/", "allow", 0, True), ("/b/", "block", 0, True)]
    rules.append(("a*" * 20 + "z", "allow", 1, True))
    pages_df = make_df(spark, [(1, "http://x.net/b/" + "a/" * 5000)], "pages")
    assert (
        evaluate_url_rules(pages_df, spark.createDataFrame(rules, RULES_SCHEMA))
        .first()
        .verdict
        == "block"
    )
