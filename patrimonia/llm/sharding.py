"""Shards of near-equal bytes that keep documents with like metadata together.

The documents are points in the space of their metadata. The whole is split at
the weighted median of its widest dimension, and so is each part, until the
parts have the target size. Medians come from histograms that are refined
around the middle, so a split reads counts and never a sorted part; documents
with equal values are told apart by a hash, so that a value which a third of
them share can be split too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrimonia.llm.storage import kept, read_table

BUCKETS = 4096
MOST_SHARDS = 100_000
SLOT_ROWS = 50_000
HALF = (1 << 31) - 1
NODE = ["low", "leaves"]


def position(docs: DataFrame, name: str) -> Column:
    """A number that orders the values of a column; texts by their first bytes."""
    if docs.schema[name].dataType.typeName() == "string":
        start = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 7)), 14, "0")
        return F.conv(start, 16, 10).cast("double")
    return F.col(name).cast("double")


def keyed(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Each row's ``size`` and a long ``keys`` value for each dimension: its
    place between the extremes, then a hash. Nulls stand at the low end."""
    places = [position(docs, d) for d in dimensions]
    ends = docs.agg(*(f(p) for p in places for f in (F.min, F.max))).first()
    keys = []
    for i, place in enumerate(places):
        low, high = ends[2 * i], ends[2 * i + 1]
        share = (place - F.lit(low)) / F.lit(high - low) if low is not None and high > low else F.lit(0.0)
        upper = F.floor(F.coalesce(share, F.lit(0.0)) * HALF)
        keys.append(F.shiftleft(upper, 31) + F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(i)), 33))
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    return docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.array(*keys).alias("keys"))


def medians(rows: DataFrame, dimensions: int) -> DataFrame:
    """For each part of several shards, its widest dimension and the key up to
    which its rows go to the first half of them. One row for each part."""
    extremes = [f(F.col("keys")[i]).alias(f"{n}{i}") for i in range(dimensions) for n, f in (("min", F.min), ("max", F.max))]
    parts = rows.where("leaves > 1").groupBy(*NODE).agg(F.sum("size").alias("total"), *extremes)
    widths = F.array(*(F.col(f"max{i}") - F.col(f"min{i}") for i in range(dimensions)))
    widest = (F.array_position(widths, F.array_max(widths)) - 1).cast("int")
    search = parts.withColumn("widest", widest).select(
        *NODE,
        "widest",
        F.array(*(F.col(f"min{i}") for i in range(dimensions)))[F.col("widest")].alias("first"),
        F.array(*(F.col(f"max{i}") for i in range(dimensions)))[F.col("widest")].alias("last"),
        F.expr("total * (leaves div 2) / leaves").alias("wanted"),
        F.lit(0).cast("long").alias("before"),
        F.lit(0).cast("long").alias("weight"),
    )
    search = kept(search)
    while True:
        key = F.col("keys")[F.col("widest")]
        # At most one row for each shard, which MOST_SHARDS limits.
        near = rows.join(F.broadcast(search), NODE).withColumn("key", key).where("key BETWEEN first AND last")
        bucket = F.expr(f"(key - first) div ((last - first) div {BUCKETS} + 1)").alias("bucket")
        same = [*NODE, "widest", "wanted", "before"]
        counts = near.groupBy(*same, bucket).agg(F.sum("size").alias("weight"), F.min("key").alias("first"), F.max("key").alias("last"))
        up_to = F.sum("weight").over(Window.partitionBy(*NODE).orderBy("bucket"))
        counts = counts.withColumn("up_to", F.col("before") + up_to)
        middle = counts.where("up_to >= wanted AND up_to - weight < wanted")
        search = kept(middle.select(*NODE, "widest", "first", "last", "wanted", F.expr("up_to - weight").alias("before"), "weight"))
        if search.where("first < last").isEmpty():
            nearer = F.expr("before + weight - wanted <= wanted - before")
            return search.select(*NODE, "widest", F.when(nearer, F.col("last")).otherwise(F.col("last") - 1).alias("limit"))


def kd_tree_shards(docs: DataFrame, dimensions: Sequence[str], target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard``
    and ``slot``, the row's number in its shard from 0 without gaps.

    Give the wanted bytes of a shard, or the number of shards. A null text has
    no bytes. Rows without an id, or with equal ids, are rows like any other;
    those that agree in all of their metadata too can't be told apart and stay
    in one shard. With fewer documents than shards some shards stay empty. An
    empty table gives an empty table.
    """
    rows = kept(keyed(docs, dimensions))
    if shards is None:
        shards = max(1, round((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    if shards > MOST_SHARDS:
        raise ValueError(f"{shards} shards; raise target_bytes to have at most {MOST_SHARDS}")
    count = rows.count()
    rows = rows.withColumns({"low": F.lit(0), "leaves": F.lit(shards)})
    for _ in range(math.ceil(math.log2(shards)) if count else 0):
        cut = medians(rows, len(dimensions))
        rows = rows.join(F.broadcast(cut), NODE, "left")
        half, left = F.expr("int(leaves div 2)"), F.col("keys")[F.col("widest")] <= F.col("limit")
        low = F.when(left | (F.col("leaves") == 1), F.col("low")).otherwise(F.col("low") + half)
        leaves = F.when(F.col("leaves") == 1, 1).when(left, half).otherwise(F.col("leaves") - half)
        rows = kept(rows.select("doc_id", "size", "text_crc32", "keys", low.alias("low"), leaves.alias("leaves")))
    return numbered(rows.select("doc_id", "size", "text_crc32", F.col("low").alias("shard")), math.ceil(count / shards / SLOT_ROWS))


def numbered(rows: DataFrame, blocks: int) -> DataFrame:
    """Number the rows of each shard from 0, in blocks that one task can sort."""
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(max(1, blocks))))
    sizes = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id")) - 1
    out = rows.withColumn("within", within).join(starts, ["shard", "block"])
    return out.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents in 16 shards, by source, language and length. Adding
    a shard would deal them all anew, so ``grown_shard`` is null."""
    shards = kd_tree_shards(read_table(spark, folder, "documents"), ["source", "lang", "n_chars"], shards=16)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", grown)
