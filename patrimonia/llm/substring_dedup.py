"""Removal of word passages that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash. The documents
are cut into parts that follow the order of ``doc_id``, and each part sends
its distinct window hashes, dealt by hash range, to tasks that find out which
of them an earlier part holds too. One bit for each hash comes back. Repeated
windows then merge into maximal intervals of words, which are cut out.

A window that a third of the corpus shares is sent once for each part, so no
task receives more than the distinct windows of its hash range.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrimonia.llm import words as wd
from patrimonia.llm.storage import read_table

WINDOW = 13
PART_BYTES = 4 << 20
PART = "__part"


def in_parts(docs: DataFrame, part_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with a part number that never falls as ``doc_id`` grows, and
    the number of parts. Documents without an id are in the last part."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / part_bytes))
    shares = [i / parts for i in range(1, parts)]
    limits = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * parts))).first()[0] if shares else None
    if not limits:
        return docs.withColumn(PART, F.lit(0)), 1
    splits = [-math.inf, *sorted({float(x) for x in limits}), math.inf]
    cut = Bucketizer(splits=splits, inputCol="__id", outputCol=PART, handleInvalid="keep")
    dealt = cut.transform(docs.withColumn("__id", F.col("doc_id").cast("double"))).drop("__id")
    return dealt.withColumn(PART, F.coalesce(F.col(PART), F.lit(len(splits))).cast("int")), parts


def part_windows(table: pa.Table, width: int) -> tuple[pa.Table, wd.Words, np.ndarray, np.ndarray]:
    """The part's rows by ``doc_id``, their words, and the positions and hashes
    of all their windows."""
    table = table.sort_by([("doc_id", "ascending")])
    split = wd.split_words(table["text"].combine_chunks())
    at = np.flatnonzero(wd.window_starts(split.bounds, width))
    hashes = wd.window_hashes(split.hashes(), width)
    return table, split, at, hashes[at]


def range_ends(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal hash ranges ends in sorted hashes."""
    limits = [(i << 64) // ranges for i in range(1, ranges)]
    return np.append(np.searchsorted(hashes, np.array(limits, np.uint64)), len(hashes))


def distinct_windows(width: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    """For each hash range that has any, the distinct window hashes of one part.
    So there are never more rows than hashes, however many parts there are."""

    def run(table: pa.Table) -> pa.Table:
        part = table[PART][0].as_py()
        hashes = np.unique(part_windows(table, width)[3])
        ends = range_ends(hashes, ranges)
        starts = np.append(0, ends[:-1])
        some = np.flatnonzero(ends > starts)
        slices = [hashes[starts[i] : ends[i]].tobytes() for i in some]
        wd.give_back()
        return pa.table(
            {
                "hash_range": pa.array(some.astype(np.int32)),
                "part": pa.array(np.full(len(some), part, np.int32)),
                "hashes": pa.array(slices, pa.binary()),
            }
        )

    return run


def held_earlier(table: pa.Table) -> pa.Table:
    """One bit for each hash: whether an earlier part sent it too."""
    table = table.sort_by([("part", "ascending")])
    slices = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
    hashes = np.concatenate(slices)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:][ordered[1:] == ordered[:-1]]] = True
    flags = np.split(repeated, np.cumsum([len(x) for x in slices])[:-1])
    bits = pa.array([np.packbits(x).tobytes() for x in flags], pa.binary())
    wd.give_back()
    return table.drop_columns(["hashes"]).append_column("flags", bits)


def without_words(text: str, removed: np.ndarray) -> str:
    """``text`` without the words marked in ``removed``; white space that
    follows a removed word goes with it."""
    raw = np.frombuffer(text.encode(), np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    begins = ~space
    begins[1:] &= space[:-1]
    word = np.cumsum(begins) - 1
    return raw[(word < 0) | ~removed[np.maximum(word, 0)]].tobytes().decode()


def cut_passages(width: int, ranges: int, columns: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One part's documents without their repeated passages."""

    def run(table: pa.Table, flags: pa.Table) -> pa.Table:
        table, split, at, hashes = part_windows(table, width)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        earlier = np.zeros(len(distinct), bool)
        ends = range_ends(distinct, ranges)
        for hash_range, bits in zip(flags["hash_range"].to_pylist(), flags["flags"].to_pylist()):
            start, end = ends[hash_range - 1] if hash_range else 0, ends[hash_range]
            earlier[start:end] = np.unpackbits(np.frombuffer(bits, np.uint8), count=end - start)
        ids = table["doc_id"].combine_chunks().dictionary_encode().indices.fill_null(table.num_rows)
        id_of = ids.to_numpy(zero_copy_only=False)[split.owners[at]]
        repeated = np.zeros(len(split.codes), bool)
        repeated[at] = earlier[which] | (id_of > id_of[first][which])
        removed = wd.covered(repeated, width)
        total = np.concatenate([[0], np.cumsum(removed)])
        n_removed = np.diff(total[split.bounds])
        texts = table["text"].to_pylist()
        for i in np.flatnonzero(n_removed):
            texts[i] = without_words(texts[i], removed[split.bounds[i] : split.bounds[i + 1]])
        wd.give_back()
        cut = {"text": pa.array(texts, pa.string()), "n_words": pa.array(split.counts), "n_removed": pa.array(n_removed)}
        return pa.table({c: cut.get(c, table[c] if c in table.column_names else None) for c in columns})

    return run


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` without the words that an earlier document holds too.

    A word goes if it lies in a run of ``width`` words that also stands in a
    document with a smaller ``doc_id``. All runs are judged on the input, so
    the first document of a passage keeps it. Adds ``n_words`` and
    ``n_removed``, which replace columns of those names; other columns stay.

    A null or empty text has no words and stays as it is. Texts shorter than
    ``width`` words lose nothing. Rows with equal ids do not remove each
    other's words; a null id counts as larger than any other. An empty table
    gives an empty table. ``part_bytes`` is the text that one task holds.
    """
    docs = docs.drop("n_words", "n_removed")
    dealt, parts = in_parts(docs, part_bytes)
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    sent = dealt.groupBy(PART).applyInArrow(distinct_windows(width, parts), "hash_range int, part int, hashes binary")
    flags = sent.groupBy("hash_range").applyInArrow(held_earlier, "hash_range int, part int, flags binary")
    return (
        dealt.groupBy(PART)
        .cogroup(flags.groupBy("part"))
        .applyInArrow(cut_passages(width, parts, schema.names), schema)
    )


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each stored document keeps once repeated passages are gone,
    as a digest, for comparing runs."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
