"""Connected components of large graphs with DataFrame rounds.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log^2 n) rounds, whatever the component's
diameter. Each round is a few grouped aggregations and joins on node keys;
the edge set is checkpointed between rounds so the plan stays short.

Nodes are ``(group, node)`` pairs: ``group`` keeps independent graphs (one
per raster or per county) apart, ``node`` is a long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrascreen.session import ensure_checkpoint_dir


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select("g", F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    both = _both_ways(e)
    m = both.groupBy("g", "u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.join(m, ["g", "u"]).where(F.col("v") > F.col("u")).select(
        "g", F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # Orient every edge from its larger to its smaller end.
    d = e.select("g", F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    m = d.groupBy("g", "u").agg(F.min("v").alias("m"))
    j = d.join(m, ["g", "u"])
    out = j.select("g", F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        m.select("g", "u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def _fingerprint(e: DataFrame) -> tuple:
    """Edge count and two sums of edge hashes, equal for equal edge sets in any order."""
    return tuple(e.agg(F.count("*"), *[
        F.sum(F.xxhash64(F.lit(seed), "g", "u", "v").cast("decimal(20,0)")) for seed in (1, 2)]).first())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``g, u, v``) with its component's smallest node.

    Output: ``g, node, label``, one row per node that has at least one edge.
    Nodes without edges are their own component and are left to the caller.
    """
    ensure_checkpoint_dir(spark)
    e = edges.select("g", F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where(
        F.col("u") != F.col("v")).distinct().checkpoint()
    before = _fingerprint(e)
    while before[0]:
        e = _small_star(_large_star(e)).checkpoint()
        now = _fingerprint(e)
        # Converged when a round leaves the edge set unchanged.
        if now == before:
            break
        before = now
    both = _both_ways(e)
    return both.groupBy("g", "u").agg(F.least(F.min("v"), F.first("u")).alias("label")).select(
        "g", F.col("u").alias("node"), "label")
