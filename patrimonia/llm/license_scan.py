"""Licences named or quoted in documents, found by diagonal voting.

Every run of three words of a document is hashed, and the hashes are joined to
the places of the same three words in the licence templates. A hit at word
``i`` of the text and word ``j`` of the template votes for the diagonal
``i - j``: where a text quotes a template, its hits fall on one diagonal, or on
neighbouring ones where words were put in or left out. Diagonals with enough
votes are merged with their neighbours, and the words that a merged span really
shares with the template decide.

Before the join each task leaves out hashes that no template holds. They would
join with nothing, and so the shuffles carry rows for possible licences only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrimonia.functions.groups import broadcast_if_small
from patrimonia.llm import words as wd
from patrimonia.llm.license_texts import NOTICES, PHRASES
from patrimonia.llm.storage import kept, read_table

RUN = 3
# A span holds a notice if it shares this part of its words with it. Short ones
# differ from each other by a word or two, so they must stand there word for word.
LEAST_SHARE = 0.8
SHORT = 20
# Diagonals with a smaller part of a template's votes are chance hits.
LEAST_VOTES = 0.1
# Words put in or left out between two diagonals that are still one span.
SLIP = 8

# A-Z to a-z; other ASCII characters but digits and letters separate words.
TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def license_words(texts: pa.Array) -> wd.Words:
    """Lower-case words of letters, digits and characters beyond ASCII."""
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    _, offsets, data = texts.buffers()
    data = pa.py_buffer((data.to_pybytes() if data else b"").translate(TO_WORDS))
    return wd.split_words(pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, data], offset=texts.offset))


def runs(split: wd.Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs of ``RUN`` words that lie in one text."""
    at = np.flatnonzero(wd.window_starts(split.bounds, RUN))
    return at, wd.window_hashes(split.hashes(), RUN)[at].view(np.int64)


def template_rows(phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> list[tuple]:
    """(hash, template, place, label, words, exact) for each run of words."""
    both = [*phrases, *notices]
    split = license_words(pa.array([text for _, text in both], pa.string()))
    if both and split.counts.min() < RUN:
        raise ValueError(f"a licence phrase needs {RUN} words or more")
    rows = []
    for at, value in zip(*runs(split)):
        number = int(np.searchsorted(split.bounds, at, "right")) - 1
        place = int(at - split.bounds[number])
        rows.append((int(value), number, place, both[number][0], int(split.counts[number]), number < len(phrases)))
    return rows


def possible_hits(known: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's number of words, and its runs that a template holds."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wd.small_batches([batch], limit=wd.TEXT_AT_ONCE):
                split = license_words(part.column("text"))
                at, hashes = runs(split)
                near = np.searchsorted(known, hashes)
                hit = np.append(known, 0)[near] == hashes
                hit &= near < len(known)
                at, hashes = at[hit], hashes[hit]
                owner = split.owners[at]
                limits = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32())
                starts = pa.array(at - split.bounds[owner], pa.int64())
                hits = pa.StructArray.from_arrays([starts, pa.array(hashes)], ["at", "hash"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(split.counts, pa.int64()), pa.ListArray.from_arrays(limits, hits)],
                    ["doc_id", "n_words", "hits"],
                )

    return run


def license_spans(hits: DataFrame, templates: DataFrame) -> DataFrame:
    """The spans of each row that hold a template: ``row``, ``label``,
    ``exact``, ``first_word``, ``end_word`` and ``share``."""
    votes = hits.join(broadcast_if_small(templates), "hash")
    # ``at - place`` is the diagonal; its places are at most a template's words.
    diagonal = votes.groupBy("row", "template", "label", "words", "exact", (F.col("at") - F.col("place")).alias("diagonal"))
    diagonal = diagonal.agg(F.collect_set("place").alias("places"))
    runs_in_all = F.col("words") - (RUN - 1)
    n = F.size("places")
    phrases = diagonal.where(F.col("exact") & (n == runs_in_all)).select(
        "row", "label", "exact", F.col("diagonal").alias("first_word"), (F.col("diagonal") + F.col("words")).alias("end_word"),
        F.lit(1.0).alias("share"),
    )
    own = ["row", "template"]
    strong = diagonal.where(~F.col("exact") & (n >= LEAST_VOTES * runs_in_all))
    order = Window.partitionBy(*own).orderBy("diagonal")
    slip = F.when(F.col("words") <= SHORT, 0).otherwise(SLIP)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > slip, F.lit(True))
    merged = strong.withColumn("apart", apart.cast("long")).withColumn("span", F.sum("apart").over(order))
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p, p + (RUN - 1))))
    merged = merged.groupBy(*own, "label", "words", "exact", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(covered)))).alias("found"),
        F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
        F.max(F.col("diagonal") + F.array_max("places") + RUN).alias("end_word"),
    )
    share = F.col("found") / F.col("words")
    enough = share >= F.when(F.col("words") <= SHORT, 1.0).otherwise(LEAST_SHARE)
    notices = merged.where(enough).select("row", "label", "exact", "first_word", "end_word", share.alias("share"))
    return phrases.union(notices)


def scan_licenses(
    docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES
) -> DataFrame:
    """Licences of each document.

    ``phrases`` are (label, text) pairs that count wherever all their words
    stand one after another, and ``notices`` those that count where most of
    their words do. Returns ``doc_id``, ``n_words``, ``n_base`` (places of
    phrases), ``first_word`` and ``last_word`` (the first and last of them, null
    without any), ``base_labels`` and ``labels`` (of phrases, and of both;
    sorted, joined by commas) and ``score``, the largest part of a licence's
    words that was found, 0 without a label.

    A null text is empty and has no words. Every row gives one row, repeated
    and null ids too. Texts are searched whole, whatever their length.
    """
    spark = docs.sparkSession
    rows = template_rows(phrases, notices)
    schema = "hash long, template int, place int, label string, words int, exact boolean"
    templates = spark.createDataFrame(rows, schema)
    known = np.unique(np.array([r[0] for r in rows], np.int64))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        possible_hits(known), "doc_id long, n_words long, hits array<struct<at: long, hash: long>>"
    )
    found = kept(found.withColumn("row", F.monotonically_increasing_id()))
    hits = found.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    spans = license_spans(hits, templates)
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    start = F.when(F.col("exact"), F.col("first_word"))
    summary = spans.groupBy("row").agg(
        F.count_if("exact").alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    return found.select("row", "doc_id", "n_words").join(summary, "row", "left").drop("row").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all stored documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
