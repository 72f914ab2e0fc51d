"""URL filtering with any number of allow and block pattern rules.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to this
index on their tokens, so regular expressions are evaluated for only a few candidate rules.

A pattern is matched against a URL's *address*: its lowercased host, its path and its query. As in
ad-blocking lists, ``*`` matches any text and ``^`` matches a separator or either end. A leading
``||`` anchors to the start of the host or one of its labels, and ``|`` to the start or end of the
address. Everything else is literal.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from idpair.functions.columns import max_struct, coalesce_zero
from idpair.llm.corpus import read_corpus
from idpair.llm.expressions import ascii_lower, find_all, coalesce_empty
from idpair.operators.joins import lookup_join
from idpair.storage.workspace import materialize

RULE_COLUMNS = ("pattern", "verdict", "priority", "match_case")

# Verdicts for whole sites and sections, by host and path prefix. These override all other patterns.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SITE_PRIORITY = 1

# Gambling, adult and advertising hosts, and pages with no prose content.
BLOCKED_PATTERNS = (
    "^casino^",
    "^porn^",
    "^xxx^",
    "||adult^",
    "||ads^",
    "||spam^",
    "/wp-login.php",
    "/cart/*^checkout^",
    "^sessionid=",
    ".exe|",
)

# Added to every address's tokens, so rules with no required token are checked against all URLs.
_WILDCARD_TOKEN = ""


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, ``host`` and ``path`` with its best matching rule and verdict.

    ``rules`` must have the ``RULE_COLUMNS``. Matches are ranked by highest priority, then longest
    pattern, then ``block`` first. If no rule matches, ``pattern`` and ``priority`` are null and
    the verdict is ``default``. Rules without a pattern or verdict are ignored.

    A URL that is null or has no ``://`` has an empty host and path. URLs may be of any length,
    duplicate rows are preserved, and empty input gives empty output. Extra columns are ignored
    regardless of their names.
    """
    urls = pages.select("page_id", *_parse_url(coalesce_empty("url")))
    address_tokens = array_distinct(find_all(ascii_lower("address"), "[a-z0-9]+"))
    url_tokens = urls.select(
        "address", explode(array_append(address_tokens, _WILDCARD_TOKEN)).alias("token")
    )
    ranking = [
        "priority",
        length("pattern"),
        col("verdict") == "block",
        "pattern",
        "verdict",
    ]
    best_matches = (
        lookup_join(url_tokens, [index_rules(rules, url_tokens)], ["token"], "inner")
        .filter(regexp_like("address", col("regex")))
        .groupBy("address")
        .agg(max_struct(*ranking).alias("winner"))
    )
    return lookup_join(urls, [materialize(best_matches)], ["address"]).select(
        "page_id",
        "host",
        "path",
        "winner.pattern",
        "winner.priority",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    rule_tokens = materialize(
        rules.filter((col("pattern") != "") & col("verdict").isNotNull())
        .select(
            *RULE_COLUMNS,
            explode_outer(_extract_required_tokens(col("pattern"))).alias("token"),
        )
        .fillna({"token": _WILDCARD_TOKEN, "priority": 0, "match_case": False})
    )
    distinct_tokens = rule_tokens.select("token").distinct()
    frequencies = (
        lookup_join(url_tokens.select("token"), [distinct_tokens], ["token"], "inner")
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce_zero("count"), -length("token"), "token")
    return materialize(
        lookup_join(rule_tokens, [materialize(frequencies)], ["token"])
        .groupBy(*RULE_COLUMNS)
        .agg(F.min(sort_key)["token"].alias("token"))
        .withColumn("regex", _pattern_to_regex(col("pattern"), col("match_case")))
    )


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Build a rules DataFrame from ``SITE_RULES`` and ``BLOCKED_PATTERNS``."""
    site_rules = [
        (f"||{site}", verdict, SITE_PRIORITY, True)
        for site, verdict in SITE_RULES.items()
    ]
    block_rules = [(pattern, "block", 0, False) for pattern in BLOCKED_PATTERNS]
    rows = [dict(zip(RULE_COLUMNS, rule)) for rule in site_rules + block_rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _parse_url(url: Column) -> list[Column]:
    host, path, query = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = ascii_lower(host)
    return [
        host.alias("host"),
        path.alias("path"),
        concat(host, path, query).alias("address"),
    ]


def _extract_required_tokens(pattern: Column) -> Column:
    """Extract tokens every match must contain: those not next to a wildcard or unanchored end."""
    return find_all(ascii_lower(pattern), r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")


def _pattern_to_regex(pattern: Column, match_case: Column) -> Column:
    """Convert a pattern to a regex, using atomic groups between wildcards to avoid backtracking."""
    start = (
        when(pattern.startswith("||"), r"(?:[^/?]*?\.)??")
        .when(pattern.startswith("|"), "")
        .otherwise(".*?")
    )
    body = regexp_replace(pattern, r"\A\|\|?|\|\z", "")
    body = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = replace(body, lit("^"), lit(r"(?:\A|[^A-Za-z0-9]|\z)"))
    body = replace(body, lit("*"), lit(")(?>.*?"))
    end = when(pattern.endswith("|"), r"\z)").otherwise(")")
    flags = when(match_case, "(?s)").otherwise("(?si)")
    return concat(flags, lit(r"\A(?>"), start, body, end)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL; ``rule`` names the site rule applied, if any."""
    verdicts = evaluate_url_rules(
        read_corpus(spark, data_dir, "pages"), build_default_rules(spark)
    )
    site_rule = when(col("priority") == SITE_PRIORITY, ltrim("pattern", lit("|")))
    return verdicts.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )
