"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrimonia.llm.storage import kept


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it can reach, for every
    node in the columns ``a`` and ``b`` of ``edges``.

    In each round every node joins the neighbour that comes first in an order,
    and joined nodes become one. Odd rounds take the order of the nodes
    themselves, which ends a star around its smallest node at once, whatever
    its size. Even rounds draw an order anew, so that long chains too shrink by
    a constant share. The neighbour is found by a minimum that combines before
    the shuffle. Before each round, tasks turn the edges that they hold into
    stars, which leaves few rounds to do.
    """
    edges = shortened(edges)
    names = edges.select(F.col("a").alias("node")).union(edges.select(F.col("b").alias("node"))).distinct()
    names = kept(names.withColumn("label", F.col("node")))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a"))
        first = F.min(F.struct(order(F.col("b"), turn), F.col("b").alias("to")))
        joins = both.groupBy(F.col("a").alias("from")).agg(first.alias("first"))
        own = F.struct(order(F.col("from"), turn), F.col("from").alias("to"))
        joins = kept(joins.select("from", F.least("first", own)["to"].alias("to")))
        edges = edges.join(joins, edges.a == joins["from"]).select(F.col("to").alias("a"), "b")
        edges = edges.join(joins, edges.b == joins["from"]).select("a", F.col("to").alias("b"))
        edges = shortened(edges)
        names = names.join(joins, names.label == joins["from"], "left").select("node", F.coalesce("to", "label").alias("label"))
        names = kept(names)
    roots = names.groupBy("label").agg(F.min("node").alias("root"))
    return names.join(roots, "label").select("node", "root")


def shortened(edges: DataFrame) -> DataFrame:
    """Fewer edges that join the same nodes."""
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    return kept(edges.mapInArrow(stars, "a long, b long").distinct())


def stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of edges, one from every node to the smallest node that
    it reaches within the batch."""
    for batch in batches:
        ends = np.concatenate([batch.column("a").to_numpy(), batch.column("b").to_numpy()])
        nodes, at = np.unique(ends, return_inverse=True)
        a, b = at.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
        moved = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[root[moved]]), pa.array(nodes[moved])], ["a", "b"])


def order(node: Column, turn: int) -> Column:
    return (node if turn % 2 else F.xxhash64(node, F.lit(turn))).alias("order")
