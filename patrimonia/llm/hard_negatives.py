"""Hard negatives: rows of another label that score close below a positive.

Anchors meet all rows in cells of bounded size. A first pass finds the
positives of each anchor, and a second one the rows in the score windows that
they open; each cell sends on only what can be among the first ones. The
scored pairs are then shuffled by anchor and sorted by falling score, so that
one walk over them opens a window at each positive and fills it from the rows
that follow. No anchor's pairs are ever held together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrimonia.llm.storage import kept
from patrimonia.llm.vectors import fixed_point, matrix

ROWS_IN_CELL = 4096
ANCHORS_IN_CELL = 1024
SCORED = "anchor_id long, vec_id long, score long, negative boolean"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:  # doubles hold every partial sum
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def ranked(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor its number and label, then ids, scores and labels of
    the other rows by falling score and rising id."""
    by_id = np.argsort(rows["vec_id"].to_numpy())
    a, x = matrix(anchors["x"]), matrix(rows["x"])[by_id]
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    ids, labels = rows["vec_id"].to_numpy()[by_id], rows["label"].to_numpy()[by_id]
    step = max(1, (1 << 20) // len(ids))
    for start in range(0, len(a), step):
        scores = products(a[start : start + step], x)
        for i, order in enumerate(np.argsort(-scores, axis=1, kind="stable")):
            order = order[ids[order] != own_ids[start + i]]
            yield start + i, own_labels[start + i], ids[order], scores[i, order], labels[order]


def scored(anchor_ids: np.ndarray, found: list[tuple[int, np.ndarray, np.ndarray]], negative: bool) -> pa.Table:
    counts = [len(ids) for _, ids, _ in found]
    empty = np.zeros(0, np.int64)
    return pa.table(
        {
            "anchor_id": np.repeat(anchor_ids[[i for i, _, _ in found]] if found else empty, counts),
            "vec_id": np.concatenate([empty, *(ids for _, ids, _ in found)]),
            "score": np.concatenate([empty, *(scores for _, _, scores in found)]),
            "negative": np.full(sum(counts), negative),
        }
    )


def best_positives(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The first ``n`` rows of a cell that share an anchor's label."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            for i, label, ids, scores, labels in ranked(anchors, rows):
                at = np.flatnonzero(labels == label)[:n]
                found.append((i, ids[at], scores[at]))
        return scored(anchors["vec_id"].to_numpy(), found, False)

    return run


def rows_in_windows(n: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The first ``n`` rows of a cell in each window of an anchor."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            opened = anchors["positives"].to_pylist()
            for i, label, ids, scores, labels in ranked(anchors, rows):
                other = np.flatnonzero(labels != label)
                falling = -100 * scores[other]
                inside = np.zeros(len(other), bool)
                for score in opened[i]:
                    first = np.searchsorted(falling, -high * score)
                    end = np.searchsorted(falling, -low * score, "right")
                    inside[first : min(end, first + n)] = True
                at = other[inside]
                found.append((i, ids[at], scores[at]))
        return scored(anchors["vec_id"].to_numpy(), found, True)

    return run


def fill_windows(n: int, low: int, high: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Walk over sorted pairs: a positive opens a window, and each negative
    goes to the open windows that it lies in."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for key in batch.column("key").to_pylist():
                if key["anchor_id"] != anchor:
                    anchor, windows = key["anchor_id"], []
                score = -key["below"]
                if not key["negative"]:
                    windows.append([key["vec_id"], score, 0])
                    continue
                for window in windows:
                    positive, best, filled = window
                    if filled < n and low * best <= 100 * score <= high * best:
                        window[2] += 1
                        out.append((anchor, positive, window[2], key["vec_id"], best, score))
            columns = list(zip(*out)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = [field.split()[0] for field in MINED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor``
    tells from ``vec_id`` which rows are anchors. A row's score is its exact
    inner product with the anchor, in units of 1/256 a component. An anchor's
    positives are the first ``positives`` other rows of its label. The
    negatives of a positive are the first ``negatives`` rows of other labels
    whose score is ``low`` to ``high`` per cent of the positive's. Higher
    scores come first, and equal ones by ``vec_id``.

    A null id or label, and a null, non-finite or odd-sized vector take no
    part. Of several rows with one id, the least by label and vector counts.
    A positive with a negative score has no negatives. An empty table gives an
    empty table.
    """
    rows = fixed_point(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL"), "vec_id", "label")
    one = F.min(F.struct("label", "x")).alias("row")
    rows = kept(rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "row.*"))
    anchors = rows.where(is_anchor)
    sides = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    shards, blocks = (max(1, math.ceil(n / size)) for n, size in zip(sides, (ROWS_IN_CELL, ANCHORS_IN_CELL)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # New names for the same columns: Spark mixes up the two sides otherwise.
    again = [F.col(x).alias(x) for x in ("vec_id", "label", "x")]
    dealt = rows.select(*again, part(shards).alias("shard"), every(blocks).alias("block"))

    def in_cells(asking: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        asking = asking.select("*", part(blocks).alias("block"), every(shards).alias("shard"))
        return asking.groupBy("block", "shard").cogroup(dealt.groupBy("block", "shard")).applyInArrow(answer, SCORED)

    close = in_cells(anchors, best_positives(positives))
    key = F.struct("anchor_id", (-F.col("score")).alias("below"), "negative", "vec_id").alias("key")
    # The rank filter cuts each task's pairs before the shuffle.
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy("key"))
    chosen = close.select("anchor_id", key).withColumn("rank", rank).where(F.col("rank") <= positives)
    chosen = kept(chosen.groupBy("anchor_id").agg(F.collect_list("key").alias("keys")))
    scores = F.transform("keys", lambda k: -k["below"])
    opening = anchors.join(chosen.select(F.col("anchor_id").alias("vec_id"), scores.alias("positives")), "vec_id")
    windows = in_cells(opening, rows_in_windows(negatives, low, high)).select("anchor_id", key)
    pairs = windows.union(chosen.select("anchor_id", F.explode("keys").alias("key")))
    walk = pairs.repartition("anchor_id").sortWithinPartitions("key").select("key")
    return walk.mapInArrow(fill_windows(negatives, low, high), MINED)
