"""Communes connected through shared distribution networks.

Communes and network codes form a bipartite graph; clusters are its connected components,
found with the alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  Each round is two grouped aggregations and two
joins over the edge list, needing O(log^2 n) rounds in the worst case, and no component is ever
gathered into one task.  Lineage is cut every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawflow.functions.columns import strip_text
from rawflow.session import cut_lineage

# Node names: communes sort before networks, so a component's smallest node is a commune
# whenever it holds one.
_COMMUNE = "c"
_NETWORK = "n"


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # orient every edge from the larger to the smaller node
    o = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    m = o.groupBy("u").agg(F.min("v").alias("m"))
    j = o.join(m, "u")
    return (j.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(j.select(F.col("u"), F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def _signature(edges: DataFrame) -> tuple:
    """Edge count and two order-free hashes of the edge set, from one pass without a shuffle."""
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"),
                           F.expr("bit_xor(xxhash64(v, u, 1))")).first())


def connected_labels(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, label) with label the smallest node of the node's component, for every node that
    has an edge.  `edges` has columns u and v of one orderable type."""
    e = cut_lineage(edges.where(F.col("u") != F.col("v"))
                    .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                    .distinct())
    before = _signature(e)
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e)))
        # converged when the edge set no longer changes
        after = _signature(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    # after convergence every component is a star around its smallest node
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("label"))
    leaves = e.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return leaves.unionByName(roots).groupBy("node").agg(F.min("label").alias("label"))


def network_clusters(df: DataFrame) -> DataFrame:
    """Per commune (stripped code): the smallest commune code of its cluster and the cluster's
    commune count.  Communes without networks are clusters of one."""
    rows = df.select(strip_text("code_commune").alias("code_commune"), "reseaux").where(
        F.col("code_commune").isNotNull())
    communes = rows.select("code_commune").distinct()
    edges = (rows.select("code_commune", F.explode("reseaux").alias("r"))
             .where(F.col("r.code").isNotNull())
             .select(F.concat(F.lit(_COMMUNE), F.col("code_commune")).alias("u"),
                     F.concat(F.lit(_NETWORK), F.col("r.code")).alias("v"))
             .distinct())
    labels = connected_labels(edges)
    lab = (labels.where(F.col("node").startswith(_COMMUNE))
           .select(F.expr("substring(node, 2)").alias("code_commune"),
                   F.expr("substring(label, 2)").alias("cluster")))
    c = communes.join(lab, "code_commune", "left").select(
        "code_commune", F.coalesce("cluster", "code_commune").alias("cluster"))
    sizes = c.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return c.join(sizes, "cluster").select("code_commune", "cluster", "cluster_size")
