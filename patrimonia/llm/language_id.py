"""Language identification by known words, then by ever shorter n-grams.

A word that the training texts hold scores by its frequency in each language.
An unseen word scores by the longest of its character n-grams that are known:
those of four characters, else of three, two or one. The scores of a text's
words add up, and the language with the highest sum wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrimonia.llm import words as wd
from patrimonia.llm.storage import read_table

WORD = 0
LONGEST = 4
MAX_TRAINING_ROWS = 10_000
LEAST_COUNT = 3
UNKNOWN = "und"
EDGE = 0x20  # stands before and after a word in its n-grams


def letters(split: wd.Words) -> pa.Array:
    """The vocabulary in lower case, letters only."""
    return pc.utf8_lower(pc.replace_substring_regex(split.vocabulary, r"[^\p{L}]+", ""))


def n_grams(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n`` characters at each place of each word, edges
    included, and the word that each belongs to."""
    text = " " + "  ".join(words.to_pylist()) + " "
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    inside = np.arange(len(codes)) + n <= ends[owner]
    hashes = wd.window_hashes(codes, n)
    return hashes[inside[: len(hashes)]], owner[: len(hashes)][inside[: len(hashes)]]


def word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def count_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words and n-grams of each language in a batch."""
    for batch in batches:
        for part in wd.small_batches([batch], limit=wd.TEXT_AT_ONCE):
            for lang in part.column("lang").unique():
                texts = part.column("text").filter(pc.equal(part.column("lang"), lang))
                split = wd.split_words(texts)
                plain = letters(split)
                times = np.bincount(split.codes, minlength=len(plain))
                used = pc.not_equal(plain, "").to_numpy(zero_copy_only=False) & (times > 0)
                plain, times = plain.filter(pa.array(used)), times[used]
                if len(plain):
                    yield unit_rows(lang, WORD, word_hashes(plain), times)
                    for n in range(1, LONGEST + 1):
                        hashes, owner = n_grams(plain, n)
                        yield unit_rows(lang, n, hashes, times[owner])


def unit_rows(lang: pa.Scalar, level: int, hashes: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    distinct, which = np.unique(hashes, return_inverse=True)
    counts = np.bincount(which, times, len(distinct)).astype(np.int64)
    columns = [pa.array([lang.as_py()] * len(distinct), pa.string()), pa.array(np.full(len(distinct), level, np.int32))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(distinct.view(np.int64)), pa.array(counts)], ["lang", "level", "unit", "times"])


@dataclass
class LanguageModel:
    """Languages, and for each level the sorted units with the log frequency
    of each in every language."""

    languages: list[str]
    units: dict[int, tuple[np.ndarray, np.ndarray]]

    def known(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are known, and the scores of those."""
        units, scores = self.units[level]
        at = np.minimum(np.searchsorted(units, hashes), max(0, len(units) - 1))
        hit = units[at] == hashes if len(units) else np.zeros(len(hashes), bool)
        return hit, scores[at[hit]]

    def score_words(self, words: pa.Array) -> np.ndarray:
        """The log frequency of each word in every language."""
        out = np.zeros((len(words), len(self.languages)))
        hit, scores = self.known(WORD, word_hashes(words))
        out[hit] = scores
        rest = np.flatnonzero(~hit)
        for n in range(LONGEST, 0, -1):
            if len(rest):
                hashes, owner = n_grams(words.take(pa.array(rest)), n)
                hit, scores = self.known(n, hashes)
                found = np.bincount(owner[hit], minlength=len(rest))
                for i in range(len(self.languages)):
                    out[rest, i] = np.bincount(owner[hit], scores[:, i], len(rest)) / np.maximum(found, 1)
                rest = rest[found == 0]
        return out


def fit_languages(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn from rows of ``text`` and ``lang``. Null languages are left out.

    At most about ``max_rows`` rows are read, picked by a hash of their text;
    that bounds the model, which every task gets.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    share = max_rows / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = labelled.mapInArrow(wd.lean(count_units), "lang string, level int, unit long, times long")
    counts = counts.groupBy("lang", "level", "unit").agg(F.sum("times").alias("times"))
    rows = counts.where(F.col("times") >= F.when(F.col("level") == WORD, LEAST_COUNT).otherwise(1)).toArrow()
    languages = sorted(set(rows["lang"].unique().to_pylist()))
    lang = np.searchsorted(languages, rows["lang"].to_pylist()) if languages else np.zeros(0, int)
    level, unit = rows["level"].to_numpy(), rows["unit"].to_numpy().view(np.uint64)
    model = LanguageModel(languages, {})
    for n in range(WORD, LONGEST + 1):
        at = level == n
        units, which = np.unique(unit[at], return_inverse=True)
        table = np.full((len(units), len(languages)), 0.5)
        table[which, lang[at]] += rows["times"].to_numpy()[at]
        model.units[n] = units, np.log(table / table.sum(axis=0)) if len(units) else table
    return model


def predict(model: LanguageModel, columns: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in wd.small_batches([batch], limit=wd.TEXT_AT_ONCE):
                split = wd.split_words(part.column("text"))
                plain = letters(split)
                lettered = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)[split.codes]
                used, codes = np.unique(split.codes[lettered], return_inverse=True)
                scores = model.score_words(plain.take(pa.array(used)))
                owner, n = split.owners[lettered], part.num_rows
                sums = np.stack([np.bincount(owner, s[codes], n) for s in scores.T], axis=1) if names.size > 1 else np.zeros((n, 0))
                judged = (np.bincount(owner, minlength=n) > 0) & (names.size > 1)
                best, chance = np.full(n, len(names) - 1), np.zeros(n)
                if judged.any():
                    best[judged] = sums[judged].argmax(axis=1)
                    top = sums[judged].max(axis=1, keepdims=True)
                    chance[judged] = 1 / np.exp(sums[judged] - top).sum(axis=1)
                found = [*(part.column(c) for c in columns), pa.array(names[best], pa.string()), pa.array(chance)]
                yield pa.RecordBatch.from_arrays(found, [*columns, "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The wanted columns of ``docs``, then ``lang_pred`` and ``score``, the
    model's share of belief in that language, from the whole text alone.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if the model knows no language. Equal scores go to the language that
    comes first by name. An empty table gives an empty table.
    """
    wanted = T.StructType([docs.schema[c] for c in columns])
    schema = T.StructType([*wanted, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(wd.lean(predict(model, list(columns))), schema)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the stored documents, learned from three quarters of them;
    ``held_out`` marks the rest."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
