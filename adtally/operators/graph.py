"""Graph algorithms that run in O(log n) iterations, each materialized to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import skew_safe_join, union_all
from adtally.sources.scratch import materialize, scratch_scope


def find_terminal_nodes(links: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``node`` and return the ``last`` node and the number of ``steps``.

    ``links`` must have one row per node and no cycles; ``next`` is null at the end of a path. Uses
    pointer jumping: each iteration joins every unfinished path to the path starting at its last
    node, doubling its length.
    """
    paths = materialize(
        links.select(
            "node",
            F.coalesce("next", "node").alias("last"),
            F.col("next").isNotNull().cast("long").alias("steps"),
            F.col("next").isNull().alias("finished"),
        )
    )
    finished_paths = []
    while not (unfinished_paths := paths.filter(~F.col("finished"))).isEmpty():
        continuations = union_all([*finished_paths, paths]).select(
            F.col("node").alias("last"),
            F.struct("last", "steps", "finished").alias("onward"),
        )
        finished_paths.append(paths.filter("finished"))
        paths = materialize(
            skew_safe_join(
                unfinished_paths, continuations, "last", "inner", spread_by="node"
            ).select(
                "node",
                "onward.last",
                (F.col("steps") + F.col("onward.steps")).alias("steps"),
                "onward.finished",
            )
        )
    return union_all([*finished_paths, paths]).drop("finished")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with the lowest node ID in its ``component``.

    Edges point from the higher node to the lower, and a node's parent is its lowest neighbor along
    them. Each iteration rewires parent edges to the grandparent and all other edges to the parents
    of their endpoints, until only star graphs remain (algorithm A of Liu and Tarjan, 2019).
    Self-loops are ignored.
    """
    edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    with scratch_scope() as persist_result:
        edges = materialize(
            edges.filter("high != low").distinct().withColumn("moved", F.lit(True))
        )
        while not edges.filter("moved").isEmpty():
            edges = materialize(_rewire_edges(edges))
        components = edges.select(F.explode(F.array("high", "low")), "low")
        return persist_result(components.toDF("node", "component").distinct())


def _rewire_edges(edges: DataFrame) -> DataFrame:
    """Run one iteration and return the distinct edges, flagging changed ones as ``moved``."""
    parents = edges.groupBy("high").agg(F.min("low"))
    with_parents = edges
    for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
        endpoint_parents = parents.toDF(endpoint, f"{endpoint}_parent")
        with_parents = skew_safe_join(
            with_parents,
            endpoint_parents,
            endpoint,
            spread_by=other_endpoint,
            keys_like=edges,
        )
    is_parent_edge = F.col("low") == F.col("high_parent")
    source = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
    endpoint = F.coalesce("low_parent", "low")
    return (
        with_parents.filter(source != endpoint)
        .groupBy(
            F.greatest(source, endpoint).alias("high"),
            F.least(source, endpoint).alias("low"),
        )
        .agg(
            F.bool_or(~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved")
        )
    )
