"""Extract the main text of web pages using shallow features (Kohlschütter et al., 2010).

Each page is parsed into a flat list of text blocks. A decision tree classifies each block as
content or boilerplate from its page region and from the word counts and link densities of the block
and its two neighbours. Each page is processed within its row, so no shuffle is needed.
"""

from importlib.resources import files

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    lag,
    lead,
    length,
    posexplode,
    struct,
    try_divide,
    xxhash64,
)

from idpair.functions.columns import coalesce_zero
from idpair.llm.batches import make_text_udf
from idpair.llm.corpus import read_corpus
from idpair.llm.decision_tree import Tree, fit_tree, predict
from idpair.llm.expressions import let, coalesce_empty
from idpair.llm.html_blocks import Block, split_blocks

BLOCK_NUMERIC_FIELDS = Block._fields[1:]

_BLOCKS_SCHEMA = f"array<struct<text: string, {', '.join(f'{name}: int' for name in BLOCK_NUMERIC_FIELDS)}>>"


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per ``Block`` with its ``page_id`` and ``position``, ready for labelling."""
    return (
        pages.select("page_id", _parse_html_blocks().alias("blocks"))
        .select("page_id", posexplode("blocks").alias("position", "block"))
        .select("page_id", "position", "block.*")
    )


def load_sample_blocks(spark: SparkSession) -> DataFrame:
    """Load fallback training data: hand-labelled blocks from synthetic pages in common layouts."""
    with files(__package__).joinpath("labelled_blocks.csv").open("rb") as csv_file:
        table = csv.read_csv(csv_file)
    return spark.createDataFrame(
        table.append_column("position", pa.array(range(table.num_rows)))
    )


def fit_block_tree(
    labelled_df: DataFrame, depth: int = 8, max_blocks: int = 100_000
) -> Tree:
    """Fit a tree on ``extract_page_blocks`` rows, with ``content`` true or 1 for main text.

    Unlabelled blocks only supply neighbour features. Labelled blocks are sampled by hash down to
    ``max_blocks``. If there are no labelled blocks, the tree keeps every block.
    """
    block = struct(*BLOCK_NUMERIC_FIELDS)
    page_window = Window.partitionBy("page_id").orderBy("position")
    features = _build_block_features(
        lag(block).over(page_window), block, lead(block).over(page_window)
    )
    table = (
        labelled_df.select(
            *(value.cast("double").alias(name) for name, value in features.items()),
            col("content").cast("boolean"),
            xxhash64("page_id", "position").alias("lot"),
        )
        .filter(col("content").isNotNull())
        .orderBy("lot")
        .limit(max_blocks)
        .toArrow()
    )
    feature_arrays = {name: table[name].to_numpy() for name in features}
    return fit_tree(feature_arrays, table["content"].to_numpy(), depth)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with a blank line between blocks.

    The text is empty if ``html`` is null, empty or all boilerplate. Pages are never truncated,
    duplicate rows are preserved, and empty input gives empty output. If two articles have the same
    amount of prose, the first is used. Other columns are ignored regardless of name.
    """

    def join_content_blocks(blocks: Column) -> Column:
        def is_content(block: Column, index: Column) -> Column:
            prev_block = get(blocks, index - 1)
            next_block = get(blocks, index + 1)
            return predict(tree, _build_block_features(prev_block, block, next_block))

        return array_join(F.filter(blocks, is_content)["text"], "\n\n")

    return pages.select(
        "page_id", "url", let(_parse_html_blocks(), join_content_blocks).alias("text")
    )


def _parse_html_blocks() -> Column:
    return make_text_udf(split_blocks, _BLOCKS_SCHEMA)(coalesce_empty("html"))


def _build_block_features(
    prev_block: Column, block: Column, next_block: Column
) -> dict[str, Column]:
    """Build a block's feature columns, treating a missing neighbour as an empty block."""
    features = {"place": block["place"], "heading": block["heading"]}
    for prefix, source in (
        ("", block),
        ("previous_", prev_block),
        ("next_", next_block),
    ):
        features[f"{prefix}link_density"] = try_divide(
            source["linked_words"], source["words"]
        )
        features[f"{prefix}words"] = source["words"]
    features["next_place"] = next_block["place"]
    return {name: coalesce_zero(value) for name, value in features.items()}


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, excluding menus, ads, notices and comments."""
    tree = fit_block_tree(load_sample_blocks(spark))
    texts_df = extract_main_text(read_corpus(spark, data_dir, "pages"), tree)
    return texts_df.withColumn("n_chars", length("text").cast("long"))
