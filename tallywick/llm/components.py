"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr

from tallywick.llm.runtime import stored


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of an edge list (integer columns ``a`` and ``b``) to its ``root``.

    The root is a representative node of the component. In each iteration, every node is contracted
    into the node with the lowest hash among itself and its neighbours. This shrinks any graph by a
    constant factor on average, including long chains, and never collects an adjacency list.
    """
    edges_df = _normalize_edges(raw_edges_df)
    roots_df = edges_df.select(col("a").alias("node"), col("b").alias("root")).filter(
        "false"
    )
    contractions = []
    while not edges_df.isEmpty():
        leaders_df = _select_leaders(edges_df, seed=len(contractions))
        contractions.append(leaders_df)
        for endpoint in ("a", "b"):
            joined_df = edges_df.withColumnRenamed(endpoint, "node").join(
                leaders_df, "node"
            )
            edges_df = joined_df.drop("node").withColumnRenamed("leader", endpoint)
        edges_df = _normalize_edges(edges_df)
    for leaders_df in reversed(contractions):
        leader_roots_df = leaders_df.join(
            roots_df.withColumnRenamed("node", "leader"), "leader", "left"
        )
        roots_df = leader_roots_df.select(
            "node", coalesce("root", "leader").alias("root")
        )
    return roots_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stored(ordered_df.distinct(), "edges")


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    min_hash_node = expr(f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)")
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    leader = expr(f"min_by(offer, xxhash64({seed}, offer))")
    return stored(candidates_df.groupBy("node").agg(leader.alias("leader")), "leaders")
