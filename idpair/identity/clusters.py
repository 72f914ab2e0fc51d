"""Cluster ids that belong to the same person using connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from idpair.functions.ids import nullify_zero_id
from idpair.operators.graph import connected_components
from idpair.operators.joins import lookup_join
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table
from idpair.storage.workspace import materialize


def cluster_ids(pairs: DataFrame) -> DataFrame:
    """Label each tracked id with the minimum id and the size of its connected component.

    An id paired only with null or the all-zero id gets a self-loop and forms a singleton cluster.
    """
    old_id = nullify_zero_id("old_ifa")
    new_id = nullify_zero_id("new_ifa")
    edges = pairs.select(
        coalesce(old_id, new_id).alias("a"), coalesce(new_id, old_id).alias("b")
    )
    edges = materialize(edges.dropna().distinct())
    members = materialize(connected_components(edges).toDF("ifa", "component"))
    clusters = members.groupBy("component").agg(
        F.min("ifa").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members, [clusters], ["component"]).drop("component")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster linked ids so that a person with several handsets is counted once."""
    return cluster_ids(read_table(spark, data_dir, PAIRS))
