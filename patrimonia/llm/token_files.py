"""Tokenized documents as files of packed ids.

Documents are put in ascending ``doc_id`` order over the partitions of a
range shuffle, encoded there, and written as Parquet rows of a few million
ids each, packed as in ``packed_ids``. Parquet's commit makes a lost executor
harmless: a file appears only when its task has ended.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patrimonia.llm import words as wd
from patrimonia.llm.packed_ids import pack, unpack
from patrimonia.llm.storage import read_table
from patrimonia.sources.warehouse import checkpoint_folder

END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
FILE_COLUMNS = "part int, chunk int, doc_ids array<long>, lengths array<long>, ids binary"


@dataclass
class Encoder:
    """A tokenizer and the words that it has encoded so far."""

    tokenizer: Tokenizer
    known: wd.KnownWords = field(default_factory=wd.KnownWords)

    def new_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes


    def control_strings(self) -> list[str]:
        """Strings that have an id of their own wherever they stand."""
        added = self.tokenizer.get_added_tokens_decoder().values()
        return [t.content for t in added if not (t.special and self.tokenizer.encode_special_tokens)]


@cache
def loaded(definition: str, spell_out: bool) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = spell_out
    return Encoder(tokenizer)


def pieces_of(texts: pa.Array, whole: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Texts cut into words, and the bounds of each text's words. Texts that
    hold one of the strings in ``whole`` stay in one piece, since these strings
    change how the spaces around them are encoded."""
    marked = np.zeros(len(texts), bool)
    for string in whole:
        marked |= pc.fill_null(pc.match_substring(texts, string), False).to_numpy(zero_copy_only=False)
    if not marked.any():
        return wd.cut_at_spaces(texts)
    held = pa.array(marked)
    pieces, bounds = wd.cut_at_spaces(pc.if_else(held, "", texts))
    order = np.insert(np.arange(len(pieces)), bounds[:-1][marked], len(pieces) + np.arange(marked.sum()))
    pieces = pa.concat_arrays([pieces, texts.filter(held)]).take(pa.array(order))
    return pieces, bounds + np.append(0, np.cumsum(marked))


def encode(encoder: Encoder, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and the ids per text."""
    pieces, bounds = pieces_of(texts, encoder.control_strings())
    words = pieces.dictionary_encode()
    ids, starts, sizes = encoder.known.encode(words.dictionary, encoder.new_words)
    # The end id is one more piece behind each text.
    codes = np.insert(words.indices.to_numpy(zero_copy_only=False).astype(np.int64), bounds[1:], len(starts))
    ids, ends = wd.laid_out(np.append(ids, np.int32(end_id)), np.append(starts, len(ids)), np.append(sizes, 1), codes)
    return ids.astype(np.uint32), np.diff(ends[bounds + np.arange(len(bounds))])


def encoded_chunks(definition: str, end_id: int, spell_out: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for chunk, batch in enumerate(wd.small_batches(batches)):
            ids, lengths = encode(loaded(definition, spell_out), batch.column("text"), end_id)
            columns = [[part], [chunk], [batch.column("doc_id").to_pylist()], [lengths], [pack(ids)]]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "chunk", "doc_ids", "lengths", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, spell_out: bool = True) -> None:
    """Encode the texts of ``docs`` and write their ids to the new folder
    ``path``, in ascending ``doc_id`` order, each document ended by ``end_id``.

    A null text is an empty one and has the end id alone. Null ids come first,
    and rows with equal ids stand next to each other in any order. With
    ``spell_out`` a control string inside a text, such as ``<|endoftext|>``, is
    encoded as the characters it has, so that a text can't smuggle in control
    ids; without it, as the control id.
    An empty table gives a folder without rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ranged.mapInArrow(encoded_chunks(definition, end_id, spell_out), FILE_COLUMNS)
    rows.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def documents_of_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, lengths = unpack(row["ids"]).astype("<u4"), np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends, lengths)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ends), row["part"], np.int32)),
                    pa.array(np.full(len(ends), row["chunk"], np.int32)),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(ends - lengths),
                    pa.array(lengths),
                    pa.array(sums, pa.int64()),
                ],
                ["part", "chunk", "doc_id", "at", "n_tokens", "ids_crc32"],
            )


def token_file_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files at ``path``: ``doc_id``, the number of ids
    before it (``start``), ``n_tokens`` and the CRC-32 of its ids."""
    files = spark.read.schema(FILE_COLUMNS).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    chunks = files.select("part", "chunk", size.alias("size"))
    parts = chunks.groupBy("part").agg(F.sum("size").alias("size"))
    # One row for each file part, so this window is small whatever the input.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.withColumn("chunk_start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(parts, "part")
    schema = "part int, chunk int, doc_id long, at long, n_tokens long, ids_crc32 long"
    docs = files.mapInArrow(documents_of_chunks, schema).join(starts, ["part", "chunk"])
    start = F.col("part_start") + F.col("chunk_start") + F.col("at")
    return docs.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the stored documents as token files under the session's shared
    folder and list what the files hold. Ids are those that the tokenizer gives
    by default, control strings included."""
    path = checkpoint_folder(spark, "token_files", uuid.uuid4().hex)
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(read_table(spark, folder, "documents"), path, file, spell_out=False)
    return token_file_documents(spark, path)
