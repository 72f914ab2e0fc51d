"""Each model's steady-state share of owners under current switching patterns.

This is PageRank over the flows between models. Random jumps and dangling nodes (models with no
outgoing switches) are routed through a teleport state that redistributes weight uniformly. Total
weight is conserved, so the shares converge at the mixing rate of the flows and an iteration needs
no market-wide aggregate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct, substr, when

from idpair.operators.joins import lookup_join, prepare_lookup_join
from idpair.reports.handsets import count_model_flows
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table
from idpair.storage.workspace import materialize

DAMPING = 0.85

# Number of iterations run as one job before weights are materialized and checked for convergence.
STEPS_PER_PASS = 8

MODEL_KEY = ["old_name", "market"]

# Model states are prefixed with a slash so they cannot collide with the teleport state.
STATE_KEY = ["state", "market"]
TELEPORT_STATE = "pool"


def compute_stationary_shares(flows: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Compute ``long_run_share`` per market and ``device_name`` from ``count_model_flows`` output.

    Uses power iteration, with one join and one sum per step. Stops once no weight's relative change
    over a pass exceeds ``tolerance``; the remaining error is smaller than that.
    """
    transitions = materialize(_build_transitions(materialize(flows)))
    join_transitions = prepare_lookup_join(transitions, STATE_KEY)
    current = transitions.select(*STATE_KEY, lit(1.0).alias("weight")).distinct()
    inflow = F.sum(col("weight") * col("part")).alias("weight")
    while True:
        weights = previous = current
        for _ in range(STEPS_PER_PASS):
            weights = (
                join_transitions(weights)
                .groupBy(col("target").alias("state"), "market")
                .agg(inflow)
            )
        current = materialize(weights)
        comparison = current.join(
            previous.withColumnRenamed("weight", "earlier"), STATE_KEY
        )
        if comparison.filter(
            F.abs(col("earlier") / col("weight") - 1) > tolerance
        ).isEmpty():
            break

    models = current.filter(col("state") != TELEPORT_STATE)
    totals = models.groupBy("market").agg(F.sum("weight").alias("total"))
    return lookup_join(models, [totals], ["market"]).select(
        "market",
        substr("state", lit(2)).alias("device_name"),
        (col("weight") / col("total")).alias("long_run_share"),
    )


def _build_transitions(flows: DataFrame) -> DataFrame:
    """Compute the transition probability (``part``) from each state to each ``target``.

    Every state, including the teleport state itself, sends at least ``1 - DAMPING`` of its weight
    to the teleport state. Each iteration therefore reduces the error by at least that fraction,
    even if the flows are periodic.
    """
    outflows = materialize(
        flows.select(*MODEL_KEY, "switches")
        .union(flows.select("new_name", "market", lit(0)))
        .groupBy(*MODEL_KEY)
        .agg(F.sum("switches").alias("leavers"))
    )
    old_state, new_state = (concat(lit("/"), name) for name in ("old_name", "new_name"))
    switch_edge = _transition_struct(
        old_state, new_state, DAMPING * col("switches") / col("leavers")
    )
    teleport = lit(TELEPORT_STATE)
    uniform_prob = 1 / col("count")
    teleport_edges = array(
        _transition_struct(
            old_state, teleport, when(col("leavers") > 0, 1 - DAMPING).otherwise(1.0)
        ),
        _transition_struct(teleport, old_state, DAMPING * uniform_prob),
        _transition_struct(teleport, teleport, (1 - DAMPING) * uniform_prob),
    )
    switch_transitions = lookup_join(flows, [outflows], MODEL_KEY).select(
        "market", inline(array(switch_edge))
    )
    models = lookup_join(outflows, [outflows.groupBy("market").count()], ["market"])
    return switch_transitions.unionByName(
        models.select("market", inline(teleport_edges))
    )


def _transition_struct(state: Column, target: Column, probability: Column) -> Column:
    return struct(
        state.alias("state"), target.alias("target"), probability.alias("part")
    )


def model_long_run_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each handset model's steady-state share of owners."""
    return compute_stationary_shares(
        count_model_flows(read_table(spark, data_dir, PAIRS))
    )
