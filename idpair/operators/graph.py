"""Graph algorithms whose iteration count is logarithmic in the length of the longest chain.

Each iteration is materialized to shared storage, so a lost executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from idpair.functions.columns import coalesce_zero
from idpair.operators.joins import lookup_join
from idpair.sources.tables import union_by_name
from idpair.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``.

    A component is identified by one of its nodes. In each iteration, every node is assigned to the
    node with the lowest reseeded hash among itself and its neighbours, and the graph is contracted
    to the edges between these groups. Chains halve, stars collapse in one step and completed
    components drop out (randomised contraction; Bögeholz, Brand and Todor, 2020). The first
    iteration ranks nodes by value, so edges to a group's minimum node need no further iterations.
    """
    label_history = []
    while True:
        labels = materialize(_find_min_neighbours(edges, seed=len(label_history)))
        label_history.append(labels)
        edges = materialize(_contract_edges(labels, edges))
        if edges.isEmpty():
            break

    components = label_history.pop()
    for labels in reversed(label_history):
        merged_labels = components.toDF("component", "merged")
        components = lookup_join(labels, [merged_labels], ["component"]).select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranks = {end: xxhash64(lit(seed), end) if seed else lit(0) for end in "ab"}
    a, b = (
        struct(rank.alias("rank"), col(end).alias("node"))
        for end, rank in ranks.items()
    )
    return (
        edges.select(explode(array("a", "b")).alias("node"), least(a, b).alias("first"))
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def _contract_edges(labels: DataFrame, edges: DataFrame) -> DataFrame:
    for end in "ab":
        edges = lookup_join(edges, [labels.toDF(end, f"group_{end}")], [end])
    a, b = col("group_a"), col("group_b")
    cross_edges = edges.filter(a != b)
    return cross_edges.select(
        least(a, b).alias("a"), greatest(a, b).alias("b")
    ).distinct()


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` to the ``end`` of its chain, counting the ``hops``.

    Both are null if the chain leads into a cycle. Uses pointer jumping: in each iteration an
    unresolved node adopts its target's pointer, doubling the distance covered. A terminating chain
    has nodes at every distance from its end, so once an iteration resolves no nodes, all remaining
    chains lead into cycles.
    """
    pending = materialize(
        successors.withColumns({"hops": lit(1).cast("long"), "finished": lit(False)})
    )
    resolved: list[DataFrame] = []
    while True:
        advanced = materialize(
            _jump_pointers(pending, union_by_name([pending, *resolved]))
        )
        resolved.append(advanced.filter("finished"))
        pending = advanced.filter(~col("finished"))
        if resolved[-1].isEmpty():
            break
    is_resolved = col("finished")
    return union_by_name([pending, *resolved]).select(
        "node",
        when(is_resolved, col("target")).alias("end"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def _jump_pointers(pending: DataFrame, pointers: DataFrame) -> DataFrame:
    next_pointers = pointers.select(
        col("node").alias("target"), struct("target", "hops", "finished").alias("ahead")
    )
    return lookup_join(pending, [next_pointers], ["target"]).select(
        "node",
        coalesce("ahead.target", "target").alias("target"),
        (col("hops") + coalesce_zero("ahead.hops")).alias("hops"),
        coalesce("ahead.finished", lit(True)).alias("finished"),
    )
