"""From stored documents to encoded training texts, stage by stage.

Each stage is a function of (session, documents, folder of tables) and works on
all that the stage before it kept. All but the last give rows with the columns
of ``documents``. ``run`` writes every stage as Parquet and reads it again, so
a stopped run has lost one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrimonia.llm.decontamination import benchmark_overlaps
from patrimonia.llm.language_id import UNKNOWN, fit_languages, identify_languages
from patrimonia.llm.near_dedup import near_duplicates
from patrimonia.llm.piece_encoding import encode_and_decode
from patrimonia.llm.storage import read_table
from patrimonia.llm.substring_dedup import remove_repeated_passages
from patrimonia.sources.warehouse import checkpoint_folder


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: those without a letter. Without
    any label to learn languages from, the letters alone decide."""
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs, model, docs.columns)
    return judged.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents that
    held nothing else."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_overlaps(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Subword ids of each text, with a digest of the text they decode to."""
    return encode_and_decode(docs)


STAGES = [
    ("languages", keep_languages),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("subword ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    target = checkpoint_folder(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
