"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Two small collections of
half-keys are made from few minima, and every half-key of the one is paired
with every half-key of the other: ``m`` half-keys on each side give ``m * m``
tables, from about the square root of the minima that separate tables would
need. Documents that meet in a table and agree in half of their minima are
put in one family, and inside a family all pairs are compared on full
shingle sets.

Equal sets are one document throughout, and documents that a task has already
tied to another one in a table aren't sent on, so a table key that a third of
the corpus shares reaches its task as a few rows of each sender. Such a key
compares each document with a few others only. So all keys are gone through
again once families are known: wherever one key holds documents of several
families, all pairs between those families are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrimonia.llm import words as wd
from patrimonia.llm.components import components
from patrimonia.llm.storage import kept, read_table

HASHES_IN_HALF = 2
RECALL = 0.998
NEIGHBOURS = 4
BLOCK = 512
# Documents of one table key that a task compares with as many others at a time.
KEY_BLOCK = 4096


def half_keys(percent: int) -> int:
    """Half-keys on each side with which two sets of exactly this similarity
    meet in a table with probability ``RECALL``."""
    alike = (percent / 100) ** HASHES_IN_HALF
    return next(m for m in range(2, 100) if (1 - (1 - alike) ** m) ** 2 >= RECALL)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, sorted, and their bounds. A
    text of fewer words than ``width`` is one shingle."""
    split = wd.split_words(texts, lower=True)
    hashes, owners, counts = split.hashes(), split.owners.astype(np.uint64), split.counts
    keep = (1 << 48) - 1  # the upper bits hold the text's number
    at = np.flatnonzero(wd.window_starts(split.bounds, width))
    found = [(owners[at] << np.uint64(48)) | (wd.window_hashes(hashes, width)[at] & np.uint64(keep))]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        values = hashes[split.bounds[short][:, None] + np.arange(n)]
        whole = wd.mixed((values * wd.ROLL ** np.arange(1, n + 1, dtype=np.uint64)).sum(axis=1, dtype=np.uint64) + np.uint64(n))
        found.append((short.astype(np.uint64) << np.uint64(48)) | (whole & np.uint64(keep)))
    values = np.unique(np.concatenate(found))
    limits = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(48)
    return values & np.uint64(keep), np.searchsorted(values, limits)


def minima(values: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """``n`` minima of each set, as 32-bit numbers; the sets aren't empty."""
    factors = np.random.default_rng(7).integers(1 << 62, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(bounds) - 1, n), np.uint32)
    for i, factor in enumerate(factors):
        out[:, i] = np.minimum.reduceat(values * factor, bounds[:-1]) >> np.uint64(32)
    return out


def describe(width: int, n: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Set size, a 128-bit name of the set, and its minima for each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wd.small_batches(batches, limit=wd.TEXT_AT_ONCE):
            values, bounds = shingle_sets(batch.column("text"), width)
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            names, signatures = np.zeros((len(sizes), 2), np.uint64), np.full(len(sizes), None, object)
            if len(some):
                starts = bounds[some]
                names[some, 0] = np.add.reduceat(wd.mixed(values), starts)
                names[some, 1] = np.add.reduceat(wd.mixed(values + wd.ROLL), starts)
                found = minima(values, np.append(starts, len(values)), n)
                signatures[some] = [x.tobytes() for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes.astype(np.int64)),
                    pa.array([x.tobytes() for x in names], pa.binary()),
                    pa.array(signatures, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_name", "minima"],
            )

    return run


def table_keys(found: np.ndarray) -> np.ndarray:
    """A key for each pair of half-keys, with the table's number in it."""
    halves = found.astype(np.uint64).reshape(len(found), 2, -1, HASHES_IN_HALF)
    halves = wd.mixed((halves[..., 0] << np.uint64(32)) | halves[..., 1])
    m = halves.shape[2]
    number = np.arange(m * m, dtype=np.uint64).reshape(m, m)
    keys = wd.mixed(halves[:, 0, :, None] * wd.ROLL + halves[:, 1, None, :] + number)
    return keys.reshape(len(found), m * m)


def tie(keys: np.ndarray, ids: np.ndarray, found: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ties between documents that share a key, and the positions of those not
    tied to an earlier one. ``keys`` are sorted; position ``i`` holds the
    document ``rows[i]`` of ``ids`` and ``found``."""
    tied, pairs = np.zeros(len(keys), bool), []
    position = np.arange(len(keys))
    new = np.append(True, keys[1:] != keys[:-1])
    leader = np.maximum.accumulate(np.where(new, position, 0))
    for other in [leader, *(position - i for i in range(1, NEIGHBOURS + 1))]:
        at = np.flatnonzero((other >= leader) & (other < position))
        a, b = rows[other[at]], rows[at]
        alike = (found[a] == found[b]).mean(axis=1) >= 0.5
        tied[at[alike]] = True
        pairs.append(np.stack([ids[a[alike]], ids[b[alike]]], axis=1))
    return np.unique(np.concatenate(pairs), axis=0), np.flatnonzero(~tied)


def rows_of(keys: np.ndarray, ids: np.ndarray, signatures: list, ties: np.ndarray) -> pa.RecordBatch:
    """Documents to be sent on by their key, then the ties found so far."""
    nothing = [None] * len(ties)
    columns = {
        "key": pa.array(np.concatenate([keys.view(np.int64), ties[:, 1]])),
        "doc_id": pa.array(np.concatenate([ids, ties[:, 1]])),
        "minima": pa.array([*signatures, *nothing], pa.binary()),
        "other": pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(ties[:, 0], pa.int64())]),
    }
    return pa.RecordBatch.from_pydict(columns)


def matrix(column: pa.Array) -> np.ndarray:
    values = b"".join(column.to_pylist())
    return np.frombuffer(values, np.uint32).reshape(len(column), -1)


def ties_of_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All table keys of each document, less those that the batch settles."""
    for batch in batches:
        if batch.num_rows:
            found, ids = matrix(batch.column("minima")), batch.column("doc_id").to_numpy()
            order = np.lexsort(found.T[::-1])
            found, ids = found[order], ids[order]
            keys = table_keys(found)
            rows = np.repeat(np.arange(len(ids)), keys.shape[1])
            by_key = np.argsort(keys.ravel(), kind="stable")
            keys, rows = keys.ravel()[by_key], rows[by_key]
            ties, rest = tie(keys, ids, found, rows)
            signatures = np.array([x.tobytes() for x in found], object)
            yield rows_of(keys[rest], ids[rows[rest]], list(signatures[rows[rest]]), ties)


def ties_of_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties among rows that come sorted by key; the last key of a batch waits
    for the next one."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        settled = table.filter(table["other"].is_valid())
        yield from settled.select(["other", "doc_id"]).rename_columns(["a", "b"]).to_batches()
        table = table.filter(table["other"].is_null())
        table = pa.concat_tables([waiting, table]) if waiting is not None else table
        if table.num_rows:
            keys = table["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            yield from found_ties(table.slice(0, whole))
            waiting = table.slice(whole)
    if waiting is not None:
        yield from found_ties(waiting)


def found_ties(table: pa.Table) -> Iterator[pa.RecordBatch]:
    keys = table["key"].to_numpy()
    shared = np.zeros(len(keys), bool)
    shared[1:] = keys[1:] == keys[:-1]
    shared[:-1] |= shared[1:]
    if shared.any():
        table, keys = table.filter(pa.array(shared)), keys[shared]
        found = matrix(table["minima"].combine_chunks())
        ties, _ = tie(keys, table["doc_id"].to_numpy(), found, np.arange(len(keys)))
        yield pa.RecordBatch.from_arrays([pa.array(ties[:, 0]), pa.array(ties[:, 1])], ["a", "b"])


def keys_of_families(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All table keys of each document, with its family."""
    for batch in batches:
        if batch.num_rows:
            keys = table_keys(matrix(batch.column("minima")))
            ids, family = (np.repeat(batch.column(x).to_numpy(), keys.shape[1]) for x in ("doc_id", "family"))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids), pa.array(family)], ["key", "doc_id", "family"])


def ties_of_families(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties between families, from all pairs of documents that share a group
    and aren't of one family. Rows come sorted by group."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]) if waiting is not None else table
        if table.num_rows:
            groups = table["group"].to_numpy()
            whole = int(np.searchsorted(groups, groups[-1]))
            yield from compared_families(table.slice(0, whole))
            waiting = table.slice(whole)
    if waiting is not None:
        yield from compared_families(waiting)


def compared_families(table: pa.Table) -> Iterator[pa.RecordBatch]:
    if not table.num_rows:
        return
    groups, family = table["group"].to_numpy(), table["family"].to_numpy()
    found = matrix(table["minima"].combine_chunks())
    new = np.append(True, groups[1:] != groups[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(groups)), 0))
    at, back, pairs = np.arange(len(groups)), 0, [np.zeros((0, 2), np.int64)]
    while len(at):
        back += 1
        at = at[at - back >= first[at]]
        apart = at[family[at - back] != family[at]]
        alike = apart[(found[apart - back] == found[apart]).mean(axis=1) >= 0.5] if len(apart) else apart
        pairs.append(np.stack([family[alike - back], family[alike]], axis=1))
    ties = np.unique(np.concatenate(pairs), axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(ties[:, 0]), pa.array(ties[:, 1])], ["a", "b"])


def block_pairs(key: str) -> Column:
    """The pairs of blocks in which a row meets all others of its group, given
    the group's number of ``blocks``."""
    own = F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")
    return F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda i: F.struct(F.least(i, own).alias("low"), F.greatest(i, own).alias("high")),
    )


def joined_families(sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the documents in families: any two that share a
    table key and agree in half of their minima are in one."""
    sent = sets.select("doc_id", "minima").mapInArrow(wd.lean(ties_of_batch), "key long, doc_id long, minima binary, other long")
    by_key = sent.repartition("key").sortWithinPartitions("key")
    families = components(by_key.mapInArrow(wd.lean(ties_of_keys), "a long, b long"))

    placed = sets.join(families, sets.doc_id == families.node, "left")
    placed = kept(placed.select("doc_id", "minima", F.coalesce("root", "doc_id").alias("family")))
    keyed = placed.mapInArrow(wd.lean(keys_of_families), "key long, doc_id long, family long")
    held = keyed.groupBy("key").agg(F.min("family").alias("low"), F.max("family").alias("high"), F.count(F.lit(1)).alias("n"))
    several = kept(held.where("low < high").select("key", F.ceil(F.col("n") / KEY_BLOCK).cast("int").alias("blocks")))
    met = keyed.join(several, "key").select("key", "doc_id", F.explode(block_pairs("doc_id")).alias("pair"))
    met = met.select("doc_id", F.xxhash64("key", "pair.low", "pair.high").alias("group")).join(placed, "doc_id")
    met = met.select("group", "family", "minima").repartition("group").sortWithinPartitions("group")
    ties = met.mapInArrow(wd.lean(ties_of_families), "a long, b long")
    return components(families.select(F.col("root").alias("a"), F.col("node").alias("b")).union(ties))


def linked(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray, percent: int) -> np.ndarray:
    """For each of ``rows``, the first of them that it reaches over links of at
    least ``percent`` similarity. Only shingles that two sets share take part
    in the products that count common shingles."""
    sizes = (bounds[rows + 1] - bounds[rows]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), sizes)
    own = np.concatenate([values[bounds[r] : bounds[r + 1]] for r in rows])
    _, column, count = np.unique(own, return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    owner, column = owner[shared], number[column[shared]]
    common = np.zeros((len(rows), len(rows)), np.float32)
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    step = 4096
    for start in range(0, int(number[-1]) + 1, step):
        lo, hi = np.searchsorted(column, [start, start + step])
        held = np.zeros((len(rows), step), np.float32)
        held[owner[lo:hi], column[lo:hi] - start] = 1
        common += held @ held.T
    both = common.astype(np.int64)
    links = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(links, True)
    label = np.arange(len(rows))
    while True:
        lower = np.where(links, label[None, :], len(rows)).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def confirm(width: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links confirmed on full shingle sets, for the families in one group."""

    def run(table: pa.Table) -> pa.Table:
        values, bounds = shingle_sets(table["text"].combine_chunks(), width)
        ids, family = table["doc_id"].to_numpy(), table["family"].to_numpy()
        order = np.lexsort((ids, family))
        edges = []
        for rows in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            if len(rows) > 1:
                edges.append(np.stack([ids[rows[linked(values, bounds, rows, percent)]], ids[rows]], axis=1))
        edges = np.concatenate(edges) if edges else np.zeros((0, 2), np.int64)
        edges = edges[edges[:, 0] != edges[:, 1]]
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``width``-word shingles (A-Z in lower
    case) are at least ``percent`` per cent alike. ``component_id`` is the
    smallest ``doc_id`` that a document reaches over links, its own included,
    and ``kept`` marks that document.

    A text of fewer words than ``width`` is one shingle. A null or blank text
    has no shingle and is linked with nothing. A document without an id is
    kept and linked with nothing. Rows with equal ids share their component.
    An empty table gives an empty table.
    """
    m = half_keys(percent)
    schema = "doc_id long, n_shingles long, set_name binary, minima binary"
    described = kept(docs.select("doc_id", "text").mapInArrow(wd.lean(describe(width, 2 * m * HASHES_IN_HALF)), schema))
    known = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = F.min(F.struct("doc_id", "minima")).alias("first")
    sets = kept(known.groupBy("set_name").agg(first).select("set_name", "first.*"))

    families = joined_families(sets)
    members = families.select(F.col("node").alias("doc_id"), F.col("root").alias("family"))
    blocks = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = kept(members.join(blocks, "family"))
    groups = max(1, math.ceil(members.count() / BLOCK))
    group = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(groups))).otherwise(F.col("family"))
    texts = members.join(docs.select("doc_id", "text").where("doc_id IS NOT NULL"), "doc_id")
    compared = texts.select("doc_id", "text", "family", "blocks", group.alias("group"), F.explode(block_pairs("doc_id")).alias("pair"))
    links = compared.groupBy("blocks", "group", "pair").applyInArrow(confirm(width, percent), "a long, b long")

    roots = components(links)
    sets = sets.join(roots, sets.doc_id == roots.node, "left")
    sets = sets.select("set_name", F.coalesce("root", "doc_id").alias("component"))
    alone = described.join(sets, "set_name", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    out = alone.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents that are at least 85 per cent alike in three-word
    shingles, by component."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)
