"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, functions as F

from jewelbox.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (src, dst) with the smallest node it can reach, as (node, label).

    See ``component_roots`` for the edges and the method.
    """
    roots = component_roots(edges)
    smallest = materialize(roots.groupBy("root").agg(F.min("node").alias("label")), "graph-labels")
    return roots.join(smallest, "root").select("node", "label")


def component_roots(edges: DataFrame, hashed: bool = False) -> DataFrame:
    """Name one node of its component, the same for all, as each node's ``root``.

    Randomized contraction: in each round every node picks, among itself and
    its neighbours, the one with the lowest hash (salted by the round), and
    the graph is contracted onto the picked nodes. At least a constant share
    of the nodes is expected to go in each round, whatever the order of their
    names, so a long chain takes logarithmically many rounds; the loop ends
    when no edge is left. The picks of all rounds, joined one after the
    other, lead from each node to its component.

    Edges may be given in one or both directions, repeated, or with a null
    end (ignored). An edge from a node to itself makes that node a component.
    Returns (node, root). Each edge is kept in one direction. Every round is stored in the shared checkpoint
    folder: lineage stays one round long, and joins read stored tables on
    both sides, so that adaptive execution can split a node with very many edges.

    ``hashed`` says that the nodes are 64-bit hashes. They are then ordered by
    themselves with some bits turned over in each round, which shuffles half as much.
    """
    def one_way(a: str, b: str) -> list:
        return [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]

    left = materialize(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                       .select(*one_way("src", "dst")).distinct(), "graph-edges")
    picks = []
    while not left.isEmpty():
        place, node_at = _turned(len(picks)) if hashed else _salted(len(picks))
        ends = F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("other")),
                       F.struct(F.col("dst").alias("node"), F.col("src").alias("other")))
        pick = materialize(
            left.select(F.inline(ends)).groupBy("node").agg(F.min(place("other")).alias("near"))
            .select("node", node_at(F.least("near", place("node"))).alias("pick")),
            "graph-picks")
        picks.append(pick)
        from_src = pick.select(F.col("node").alias("src"), F.col("pick").alias("a"))
        from_dst = pick.select(F.col("node").alias("dst"), F.col("pick").alias("b"))
        left = materialize(left.where(F.col("src") != F.col("dst")).join(from_src, "src").join(from_dst, "dst")
                           .where(F.col("a") != F.col("b")).select(*one_way("a", "b")).distinct(),
                           "graph-edges")
    if not picks:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    root = picks[-1]
    for pick in reversed(picks[:-1]):
        later = root.select(F.col("node").alias("pick"), F.col("pick").alias("root"))
        root = (pick.join(later, "pick", "left")
                .select("node", F.coalesce("root", "pick").alias("pick")))
    return materialize(root.withColumnRenamed("pick", "root"), "graph-roots")


def _salted(turn: int) -> tuple:
    """A node's place in the order of a round, and the node at a place."""
    return (lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("h"), F.col(node).alias("n")),
            lambda place: place["n"])


def _turned(turn: int) -> tuple:
    """The same for nodes that are hashes."""
    bits = F.lit(random.Random(turn).getrandbits(63)).cast("long")

    def turned(node: str | Column) -> Column:
        return (F.col(node) if isinstance(node, str) else node).bitwiseXOR(bits)
    return turned, turned
