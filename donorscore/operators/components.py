"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscore.sources.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two columns); the component is its smallest node.

    Each round, a node joins its first neighbour, and only links between the joined nodes go on to the
    next round. The first round orders nodes by value, which completes groups whose links all lead to their
    smallest node. Later ones order them by a new hash, so the nodes get fewer by a constant share each round,
    whatever the shape of the graph, and complete groups are not read again.
    """
    a, b = links.columns
    links = written(links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node IS NOT NULL AND other IS NOT NULL"), "links")
    rounds = []
    while True:
        both = links.union(links.select("other", "node"))
        if rounds:
            rank = lambda node: F.struct(F.xxhash64(node, F.lit(len(rounds))).alias("rank"), F.col(node).alias("id"))
            first = both.groupBy("node").agg(F.min(F.least(rank("node"), rank("other"))).alias("first")).select("node", F.col("first.id").alias("component"))
            further = first.select(F.col("node").alias("component"), F.col("component").alias("further"))
            labels = first.join(further, "component").select("node", F.col("further").alias("component"))
        else:
            labels = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("component"))
        labels = written(labels, "labels")
        rounds.append(labels)
        for end in ("node", "other"):
            links = links.join(labels.select(F.col("node").alias(end), F.col("component").alias(f"{end}_label")), end)
        links = links.where("node_label <> other_label").select(
            F.least("node_label", "other_label").alias("node"), F.greatest("node_label", "other_label").alias("other")
        )
        links = written(links.distinct(), "links")
        if links.isEmpty():
            break
    if len(rounds) == 1:
        return rounds[0]
    found = rounds.pop()
    for labels in reversed(rounds[1:]):
        found = _relabelled(labels, found)
    # The smallest node of a group kept its own label in the first round, so it is among these.
    found = written(found, "labels")
    smallest = found.groupBy("component").agg(F.min("node").alias("smallest"))
    found = found.join(smallest, "component").select("node", F.col("smallest").alias("component"))
    return written(_relabelled(rounds[0], found), "labels")


def _relabelled(labels: DataFrame, later: DataFrame) -> DataFrame:
    """``labels`` with the label that a later round gave to each label; complete groups have none."""
    later = later.select(F.col("node").alias("component"), F.col("component").alias("later"))
    return labels.join(later, "component", "left").select("node", F.coalesce("later", "component").alias("component"))
