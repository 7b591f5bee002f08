"""Cluster near-duplicates by finding the connected components of their similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.workspace import Workspace
from pumpwatch.operators.components import connected_components, contract_to_stars
from pumpwatch.operators.joins import salted_join

# Target number of edges per star contraction task.
_BLOCK_LINKS = 2_000_000


def min_value_per_component(
    workspace: Workspace, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """For each ``node`` with an edge, return the minimum ``value`` among the ``nodes`` in its component as ``least``.

    ``edges`` has numeric ``node`` and ``other`` columns. Edges are undirected and may be duplicated.
    """
    members = workspace.store(
        _find_components(workspace, edges).join(nodes.select("node", "value"), "node")
    )
    stats = workspace.store(
        members.groupBy("component").agg(
            F.min("value").alias("least"), F.count("*").alias("n_rows")
        )
    )
    return salted_join(
        members.drop("value"), stats, ["component"], key_counts=stats
    ).select("node", "least")


def _find_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Contract each partition of edges to star graphs, then merge the stars that share a node.

    Near-duplicate graphs are dense, so contraction leaves far fewer stars than edges and few iterations are needed.
    """
    edges, metrics = workspace.store_with(
        edges.select("node", "other"), n_links="count(*)"
    )
    coalesced_edges = edges.coalesce(metrics["n_links"] // _BLOCK_LINKS + 1)
    stars = workspace.store(contract_to_stars(coalesced_edges).toDF("node", "centre"))
    centres = workspace.store(
        stars.groupBy("node").agg(
            F.min("centre").alias("home"), F.max("centre").alias("last")
        )
    )
    shared_nodes = centres.filter("home <> last")
    if shared_nodes.isEmpty():
        return centres.selectExpr("node", "home AS component")
    centre_edges = stars.join(shared_nodes, "node").selectExpr(
        "centre AS node", "home AS other"
    )
    components = connected_components(centre_edges).withColumnRenamed("node", "home")
    return salted_join(centres, components, ["home"], "left").selectExpr(
        "node", "coalesce(component, home) AS component"
    )
