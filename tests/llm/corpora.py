"""Small test corpora. All texts, addresses, numbers and chat turns are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TEXT, LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "source": TEXT,
        "lang": TEXT,
        "n_chars": LONG,
    },
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "benchmark": {"item_id": LONG, "text": TEXT},
    "labels": {"doc_id": LONG, "toxic": pa.int32()},
    "conversations": {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "_salt address class count digest document failed found grade host ids kept kinds n_words node"
    " path row row_key safe score span start token verdict word words"
).split()


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls and adding ``CLASHING_COLUMNS``."""
    schema = pa.schema(SCHEMAS[name])
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for column in CLASHING_COLUMNS:
        arrow_table = arrow_table.append_column(
            column, pa.array([f"own {column}"] * len(rows), TEXT)
        )
    return arrow_table


def make_df(
    spark: SparkSession, rows: list[tuple], name: str = "documents"
) -> DataFrame:
    """Create a DataFrame from the Arrow table built by ``table``."""
    return spark.createDataFrame(table(name, list(rows)))


def write_corpus(folder: Path, **rows: list[tuple]) -> str:
    """Write the given rows to a data directory, leaving the other tables empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, rows.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a table without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def generate_text(seed: object, num_words: int = 60) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = "ba ke lo mi nu pé ra so ti vü wa ño".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for edit in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_text(
            (seed, edit), rng.choice([0, 1, 1, 2])
        ).split()
    return " ".join(words)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build edge cases: nulls in every column, duplicate rows and IDs, empty, unusual and long texts."""
    item = generate_text("item", 14)
    long_text = generate_text("long", 30_000)
    documents = [
        (doc_id, generate_text(doc_id), f"site{doc_id % 3}", "en", 1)
        for doc_id in range(20, 50)
    ]
    documents += [
        (1, None, "site0"),
        (2, "", "site0"),
        (3, " \t\r\n\x0b\x0c\n", None),
        (4, generate_text(4), "site1"),
        (4, generate_text(4), "site1"),
        (4, generate_text("same id"), "https://WWW.Site1:8080/a"),
        (None, generate_text("no id"), ""),
        (None, generate_text(4), "site2"),
        (None, None, None),
        (5, f"{long_text}\n{item.upper()} {item}! {long_text[:200]}", "site2"),
        (6, "a b c d e a b c d e a\nx y\n \nx y\n \nx y ", "site2"),
        (7, "😀 İß ǅ é \x00 <|endoftext|> END it's 12ab ΟΔΟΣ\x1c#|*", "site2"),
        (
            8,
            f"{generate_text(8)} Short-ITEM, mail ann@example.org or +1 (202) 555-0147",
            "site0",
        ),
        (9, apply_random_edits(generate_text(20), 9, 1), "site0"),
        (10, "one two three four five six seven eight nine ten", "site0"),
        (11, "x" * 5000, "site1"),
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://notorg/",
        "HTTP://A.Example.ORG/es/1",
        "http://example.org/ES/1",
        "http://anexample.org/es/",
        "http://example.org/en/123?x#y",
        "http://example.org:80/es/",
        "http://a.net?to=b.org/",
        "http://a.net/b.org/#://c.com/de/",
        "http://casino.com/fr/",
        "http://É.net/Casino\n",
        "http://m.ads-x.net/cart/7/checkout/setup.exe",
        "http://a.com/de/" + "x/" * 20_000,
    ]
    pages = [(page_id, url, f"<p>{page_id}") for page_id, url in enumerate(urls)]
    return {
        "documents": documents,
        "pages": [*pages, pages[7], (None, urls[7], None), (None, None, "")],
        "benchmark": [
            (10, item),
            (9, item),
            (9, item),
            (3, "short item"),
            (4, None),
            (5, "?!"),
        ]
        + [(None, generate_text(21, 12))],
        "labels": [
            (20, 1),
            (20, 0),
            (21, 0),
            (22, None),
            (None, 1),
            (1, 0),
            (4, 0),
            (999, 1),
        ],
        "conversations": [
            (1, 1, "assistant", "é😀 </s>"),
            (1, 0, "user", None),
            (1, None, "assistant", ""),
            (2, 0, None, "&#60;s> & <s>"),
            (2, 1, "assistant", "b"),
            (2, 1, "assistant", "a"),
            (2, 1, "assistant", "a"),
            (None, 0, "tool[/INST]", long_text),
        ],
    }
