"""Cluster documents into near-duplicate classes using Order MinHash.

1. Deduplicate exact copies, then bucket the distinct texts by sketch.
2. Partition buckets into blocks of bounded size. Each task aligns the texts in a block and emits at
   most one edge per text, so pairs are never materialized. Connected components form the classes.
3. Buckets that span several blocks may have undetected cross-block edges. Find these exactly with
   prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), which prunes texts that only share a
   passage. Texts already in the same class are not compared again.

Buckets and candidates grow with the corpus, so they are never broadcast: a test run on a small
corpus uses the same query plan as a large one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from idpair.functions.columns import most_frequent, sum_where
from idpair.llm.batches import make_text_udf
from idpair.llm.corpus import read_corpus
from idpair.llm.expressions import coalesce_empty
from idpair.llm.order_minhash import OrderMinHash, hash_words, label_occurrences
from idpair.operators.graph import connected_components
from idpair.operators.joins import lookup_join
from idpair.storage.workspace import materialize

# Approximate block size limits, in texts and in shingles; whichever is reached first applies.
BLOCK_TEXTS = 256
SHINGLES_PER_BLOCK = 500_000


def find_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest ``doc_id`` in its class.

    A class is a connected component of exact and near duplicates. Null text is treated as empty,
    and a text without words is grouped only with its exact copies. ``class_id`` is null only if
    every id in the class is null. Texts of any length are compared in full, duplicate rows are
    preserved, and empty input yields empty output. The similarity threshold is inclusive. Other
    columns are ignored, regardless of name.
    """
    sketches = _sketch_documents(docs, method)
    texts = _assign_classes(docs, sketches, method)
    class_ids = materialize(
        texts.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    )
    digest_classes = lookup_join(
        texts.select("digest", "class"), [class_ids], ["class"]
    )
    doc_digests = sketches.select("doc_id", "digest")
    return lookup_join(doc_digests, [digest_classes], ["digest"]).select(
        "doc_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one unchanged row, with the lowest id, per ``find_duplicate_classes`` class.

    Null ids sort last. Ties on id are broken by the lowest MD5 digest, and ties on both id and text
    are broken arbitrarily. Null and empty texts form one class. Other columns pass through,
    regardless of name, and empty input yields empty output.
    """
    texts = _assign_classes(docs, _sketch_documents(docs, method), method)
    first_row = F.min(struct(isnull("doc_id"), "doc_id", _row_key(col("digest"))))
    canonical_keys = texts.groupBy("class").agg(first_row["row_key"].alias("row_key"))
    return (
        docs.select(_row_key(_digest()), struct("*").alias("document"))
        .dropDuplicates(["row_key"])
        .join(canonical_keys, "row_key")
        .select("document.*")
    )


def _digest() -> Column:
    return unhex(md5(coalesce_empty("text")))


def _row_key(digest: Column) -> Column:
    """Build a join key from digest and id, so that heavily duplicated texts do not cause skew."""
    doc_id = coalesce_empty(col("doc_id").cast("string")).cast("binary")
    return concat(digest, doc_id).alias("row_key")


def _sketch_documents(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    def compute_sketch(text: str) -> tuple:
        shingles = method.shingles(hash_words(text))
        return len(shingles), method.sketch(shingles)

    sketch = make_text_udf(compute_sketch, "struct<size: long, buckets: array<long>>")(
        coalesce_empty("text")
    )
    return materialize(
        docs.select("doc_id", _digest().alias("digest"), sketch.alias("sketch"))
    )


def _assign_classes(
    docs: DataFrame, sketches: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the ``digest``, lowest ``doc_id`` and ``class`` of each distinct text."""
    texts = materialize(
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch"))
        .select(
            "digest", "doc_id", "sketch.*", monotonically_increasing_id().alias("node")
        )
    ).withColumn("class", col("node"))
    members = _partition_into_blocks(texts)
    words = _fetch_words(docs, sketches, texts.join(members, "node", "left_semi"))

    tiles = members.select("node", "class", xxhash64("bucket", "block").alias("tile"))
    merges = _link_within_tiles(tiles, words, method)
    classes = _apply_class_merges(texts.select("digest", "doc_id", "class"), merges)

    unresolved = _find_unresolved_texts(
        _apply_class_merges(members.filter(col("blocks") > 1), merges)
    )
    if not unresolved.isEmpty():
        prefixes = _build_shingle_prefixes(unresolved.join(words, "node"), method)
        classes = _apply_class_merges(
            classes, _link_within_tiles(_build_candidate_tiles(prefixes), words, method)
        )
    return materialize(classes)


def _partition_into_blocks(texts: DataFrame) -> DataFrame:
    """Hash-partition buckets of two or more texts into blocks, deduplicating identical buckets."""
    members = texts.select("node", "class", "size", explode("buckets").alias("bucket"))
    buckets = materialize(
        members.groupBy("bucket")
        .agg(
            count("*").alias("texts"),
            bit_xor(xxhash64("node")).alias("membership"),
            ceil(F.sum(_block_load_fraction())).alias("blocks"),
        )
        .filter(col("texts") > 1)
        .groupBy("membership", "texts")
        .agg(F.min("bucket").alias("bucket"), F.max("blocks").alias("blocks"))
    )
    block = pmod(xxhash64("bucket", "node"), col("blocks"))
    joined = lookup_join(members, [buckets], ["bucket"], "inner", may_broadcast=False)
    return materialize(
        joined.select("node", "class", "bucket", "blocks", block.alias("block"))
    )


def _block_load_fraction() -> Column:
    """Return the fraction of a block's capacity that a text uses."""
    return least(
        greatest(col("size") / SHINGLES_PER_BLOCK, lit(1 / BLOCK_TEXTS)), lit(1.0)
    )


def _fetch_words(docs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the hashed ``words`` of each ``node`` in ``texts``, read from one of its documents."""
    node_keys = materialize(texts.select("node", _row_key(col("digest"))))
    keyed_docs = docs.select(_row_key(_digest()), "text")
    doc_keys = sketches.select(_row_key(col("digest")))
    hash_words_udf = make_text_udf(lambda text: hash_words(text).tobytes(), "binary")
    return materialize(
        lookup_join(
            keyed_docs,
            [node_keys],
            ["row_key"],
            "inner",
            keys_from=doc_keys,
            may_broadcast=False,
        )
        .dropDuplicates(["node"])
        .select("node", hash_words_udf("text").alias("words"))
    )


def _link_within_tiles(
    tiles: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Compare the texts within each ``tile`` and map each linked class to its ``merged`` class."""

    def find_edges(tile: pa.Table) -> pa.Table:
        old_classes = tile["class"].to_numpy()
        texts = [
            np.frombuffer(buffer, np.uint32) for buffer in tile["words"].to_pylist()
        ]
        new_classes = method.merge_classes(texts, old_classes)
        _, first_indices = np.unique(old_classes, return_index=True)
        changed_indices = first_indices[
            old_classes[first_indices] != new_classes[first_indices]
        ]
        return pa.table(
            {"a": new_classes[changed_indices], "b": old_classes[changed_indices]}
        )

    tiles_with_words = tiles.join(words.hint("merge"), "node")
    edges = tiles_with_words.groupBy("tile").applyInArrow(find_edges, "a long, b long")
    return materialize(connected_components(materialize(edges)).toDF("class", "merged"))


def _apply_class_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup_join(rows, [merges], ["class"])
    return joined.withColumn("class", coalesce("merged", "class")).drop("merged")


def _find_unresolved_texts(members: DataFrame) -> DataFrame:
    """Return the texts in buckets that contain more than one class."""
    multi_class_buckets = _find_multi_class_keys(members, "bucket")
    return materialize(
        lookup_join(members, [multi_class_buckets], ["bucket"], "inner")
        .select("node", "class")
        .distinct()
    )


def _find_multi_class_keys(rows: DataFrame, key: str) -> DataFrame:
    return materialize(
        rows.groupBy(key)
        .agg(
            count("*").alias("holders"),
            (F.min("class") != F.max("class")).alias("mixed"),
        )
        .filter("mixed")
        .drop("mixed")
    )


def _build_shingle_prefixes(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each text's prefix: enough of its rarest shingles that any near duplicate shares one.

    Only shingles that also occur in another class can match. A text with ``surplus`` more of these
    than required can miss at most that many, so its first match is among the first ``surplus + 1``.
    """

    def extract_shingles(words: bytes) -> tuple:
        shingles = label_occurrences(method.shingles(np.frombuffer(words, np.uint32)))
        return (
            len(shingles),
            method.matches_needed(len(shingles)),
            shingles.view(np.int64),
        )

    shingles_udf = make_text_udf(
        extract_shingles, "struct<size: long, needed: long, shingles: array<long>>"
    )
    postings = materialize(
        texts.select("node", "class", shingles_udf("words").alias("own"))
    ).select(
        "node",
        "class",
        "own.size",
        "own.needed",
        explode("own.shingles").alias("shingle"),
    )
    shared_shingles = _find_multi_class_keys(postings, "shingle")
    surplus = size("rarest_first") - col("needed")
    prefix = F.slice("rarest_first.shingle", 1, (surplus + 1).cast("int"))
    return materialize(
        lookup_join(postings, [shared_shingles], ["shingle"], "inner")
        .groupBy("node", "class", "size", "needed")
        .agg(
            sort_array(collect_list(struct("holders", "shingle"))).alias("rarest_first")
        )
        .filter(surplus >= 0)
        .select("node", "class", "size", explode(prefix).alias("shingle"))
    )


def _build_candidate_tiles(prefixes: DataFrame) -> DataFrame:
    """Build tiles (block pairs) covering all cross-class text pairs with overlapping prefixes.

    Texts that share a shingle are grouped by its ``host``, the most frequent class among them. Each
    non-host block is paired with every other block in the group; two host blocks are never paired.
    """
    hosts = materialize(
        prefixes.groupBy("shingle", "class")
        .count()
        .groupBy("shingle")
        .agg(most_frequent("class", "count").alias("host"), count("*").alias("classes"))
        .filter(col("classes") > 1)
    )
    candidates = materialize(
        lookup_join(prefixes, [hosts], ["shingle"], "inner")
        .select("host", "node", "class", "size")
        .distinct()
    )
    is_non_host = col("class") != col("host")
    block_counts = candidates.groupBy("host").agg(
        ceil(sum_where(is_non_host, _block_load_fraction())).alias("rival_blocks"),
        ceil(sum_where(~is_non_host, _block_load_fraction())).alias("own_blocks"),
    )
    non_host_blocks = col("rival_blocks")
    host_blocks = col("own_blocks")
    node_hash = xxhash64("node")
    block = when(is_non_host, pmod(node_hash, non_host_blocks)).otherwise(
        non_host_blocks + pmod(node_hash, host_blocks)
    )
    partner_blocks = sequence(
        lit(0), non_host_blocks + when(is_non_host, host_blocks).otherwise(0) - 1
    )
    tile = xxhash64("host", least("block", "partner"), greatest("block", "partner"))
    return (
        lookup_join(candidates, [block_counts], ["host"])
        .select(
            "host",
            "node",
            "class",
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .filter(col("block") != col("partner"))
        .select("node", "class", tile.alias("tile"))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document the id of its class of exact and near duplicates."""
    return find_duplicate_classes(read_corpus(spark, data_dir))
