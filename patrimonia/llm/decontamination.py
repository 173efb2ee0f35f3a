"""Benchmark items that stand in documents, with a few words replaced or not.

Seeds are runs of words of which a fixed mask leaves some out, so a replaced
word under a gap does not hide a match. Between them the two masks find every
run of 13 words in which up to two are replaced. Documents are searched
against a bit map of the benchmark's seeds, which has a fixed size; what may
be a hit is joined with the seeds themselves, and the words around each hit
are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrimonia.llm import words as wd
from patrimonia.llm.storage import kept, read_table

MASKS = ("11101011", "110100111")
WINDOW = 13
LEAST_EQUAL = 11
MAP_BITS = 24
# Any text may hold a phrase of fewer words, so such an item must be all of it.
LEAST_PHRASE = 5


def seeds(split: wd.Words, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each mask its length, and the positions and hashes of its seeds."""
    for number, mask in enumerate(MASKS):
        at = np.flatnonzero(wd.window_starts(split.bounds, len(mask)))
        total = np.full(len(at), number, np.uint64)
        for i, used in enumerate(mask):
            if used == "1":
                total = total * wd.ROLL + hashes[at + i]
        yield len(mask), at, wd.mixed(total)


def short_runs(split: wd.Words, hashes: np.ndarray, lengths: Iterable[int], whole: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The same for runs of ``lengths`` words, all of which are used. With
    ``whole`` a run must be a text of its own."""
    for n in lengths:
        at = np.flatnonzero(wd.window_starts(split.bounds, n))
        if whole or n < LEAST_PHRASE:
            at = at[split.counts[split.owners[at]] == n]
        total = np.full(len(at), len(MASKS) + n, np.uint64)
        for i in range(n):
            total = total * wd.ROLL + hashes[at + i]
        yield n, at, wd.mixed(total)


def slots(hashes: np.ndarray) -> list[np.ndarray]:
    """The two places of each seed in the bit map."""
    return [hashes >> np.uint64(64 - MAP_BITS), (hashes >> np.uint64(8)) & np.uint64((1 << MAP_BITS) - 1)]


def item_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        split = wd.split_words(batch.column("text"), lower=True)
        owners, ids = split.owners, batch.column("item_id")
        own = split.hashes()
        for _, at, hashes in [*seeds(split, own), *short_runs(split, own, range(1, WINDOW), whole=True)]:
            first, second = slots(hashes)
            columns = [ids.take(pa.array(owners[at])), at - split.bounds[owners[at]], hashes.view(np.int64), first.view(np.int64), second.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "item_at", "seed", "slot", "other_slot"])


def item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        split = wd.split_words(batch.column("text"), lower=True)
        each = np.split(split.hashes(), split.bounds[1:-1])
        words = pa.array([x.tobytes() for x in each[: batch.num_rows]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), words], ["item_id", "item_words"])


def bit_map(listed: DataFrame) -> np.ndarray:
    """Bit map of all seeds: at most 2**18 rows of 64 bits reach the driver."""
    places = listed.select(F.explode(F.array("slot", "other_slot")).alias("slot"))
    bit = F.expr("shiftleft(1L, int(slot % 64))")
    rows = places.groupBy(F.expr("slot div 64").alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    out[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def possible_hits(bits, lengths: list[int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The stretches of words around seeds that the bit map holds. ``lengths``
    are those of items shorter than the window."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wd.small_batches([batch], limit=wd.TEXT_AT_ONCE):
                split = wd.split_words(part.column("text"), lower=True)
                hashes, owners = split.hashes(), split.owners
                found = []
                for length, at, own in [*seeds(split, hashes), *short_runs(split, hashes, lengths, whole=False)]:
                    hit = np.ones(len(own), bool)
                    for slot in slots(own):
                        hit &= (bits.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                    found.append(np.stack([at[hit], at[hit] + length, own[hit].view(np.int64)]))
                start, end, own = np.concatenate(found, axis=1)
                order = np.argsort(start, kind="stable")
                start, end, own = start[order], end[order], own[order]
                low = np.maximum(end - WINDOW, split.bounds[owners[start]])
                high = np.minimum(start + WINDOW, split.bounds[owners[start] + 1])
                # A stretch ends where the next hit's surroundings don't touch it.
                reach = np.maximum.accumulate(high) if len(high) else high
                new = np.flatnonzero((low[1:] > reach[:-1]) | (owners[start[1:]] != owners[start[:-1]])) + 1
                groups = [g for g in np.split(np.arange(len(start)), new) if len(g)]
                spans = [(low[g].min(), high[g].max()) for g in groups]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array([owners[a] for a, _ in spans], pa.int64())),
                        pa.array([a - split.bounds[owners[a]] for a, _ in spans], pa.int64()),
                        pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                        pa.array([own[g] for g in groups], pa.list_(pa.int64())),
                        pa.array([start[g] - a for g, (a, _) in zip(groups, spans)], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "at", "words", "seeds", "places"],
                )

    return run


def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligned words that lie in a run with enough equal ones. All words of an
    item shorter than such a run must be equal."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            words, item = (np.frombuffer(row[c], np.uint64) for c in ("words", "item_words"))
            low, high = max(0, row["shift"]), min(len(words), row["shift"] + len(item))
            equal = words[low:high] == item[low - row["shift"] : high - row["shift"]]
            if len(item) < WINDOW:
                inside = np.arange(len(equal)) if len(equal) == len(item) and equal.all() else []
            else:
                total = np.append(0, np.cumsum(equal))
                starts = np.append(total[WINDOW:] - total[:-WINDOW] >= LEAST_EQUAL, np.zeros(WINDOW - 1, bool))
                inside = np.flatnonzero(wd.covered(starts[: len(equal)], WINDOW)) if len(equal) >= WINDOW else []
            if len(inside):
                first, last = inside[0], inside[-1] + 1
                out.append((row["doc_id"], row["item_id"], int(row["at"] + low + first), int(last - first), int(equal[first:last].sum())))
        columns = list(zip(*out)) or [[]] * 5
        names = ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold text of a benchmark item, one row for each pair:
    ``doc_id``, ``item_id``, the place of the first shared word, the words in
    the overlap and how many of them are equal.

    Document and item overlap where 11 of 13 words in a row are equal, A-Z in
    lower case. Of an item of 5 to 12 words all must stand there, and a shorter
    one must be the whole document. Null and empty texts match nothing. Rows
    with equal ids count as one document. Without documents or items the
    result is empty.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL")
    listed = items.mapInArrow(item_seeds, "item_id long, item_at long, seed long, slot long, other_slot long")
    bits = docs.sparkSession.sparkContext.broadcast(bit_map(listed))
    words = kept(items.mapInArrow(item_words, "item_id long, item_words binary"))
    sizes = words.select((F.length("item_words") / 8).cast("int").alias("n")).where(F.col("n").between(1, WINDOW - 1))
    lengths = sorted(r.n for r in sizes.distinct().collect())
    schema = "doc_id long, at long, words binary, seeds array<long>, places array<long>"
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    stretches = kept(texts.mapInArrow(wd.lean(possible_hits(bits, lengths)), schema))
    hits = stretches.select("doc_id", "at", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
    hits = hits.select("doc_id", "at", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    shift = (F.col("place") - F.col("item_at")).alias("shift")
    aligned = hits.join(listed, "seed").select("doc_id", "at", "item_id", shift).distinct()
    pairs = aligned.join(stretches.select("doc_id", "at", "words"), ["doc_id", "at"]).join(words, "item_id")
    found = pairs.mapInArrow(compared, "doc_id long, item_id long, first_word long, n_words long, n_equal long")
    best = F.max(F.struct("n_equal", "n_words", -F.col("first_word"))).alias("best")
    found = found.groupBy("doc_id", "item_id").agg(best)
    return found.select("doc_id", "item_id", (-F.col("best.col3")).alias("first_word"), "best.n_words", "best.n_equal")


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps of the stored documents with the stored benchmark."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
