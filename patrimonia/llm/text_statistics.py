"""Counts of words, symbols and repetition in whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patrimonia.llm import words as wd

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
REPEATED_WINDOW = 3


def sums_per_text(texts: pa.Array, chosen: np.ndarray) -> np.ndarray:
    """The number of bytes of each text for which ``chosen`` is true."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(len(texts), np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    total = np.append(0, np.cumsum(chosen[raw], dtype=np.int64))
    return np.diff(total[offsets - offsets[0]])


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lists = pc.split_pattern(texts, "\n")
    owners = pc.list_parent_indices(lists).to_numpy()
    lines = lists.flatten().dictionary_encode()
    worded = pc.not_equal(pc.ascii_trim_whitespace(lines.dictionary), "").to_numpy(zero_copy_only=False)
    codes = lines.indices.to_numpy()
    kept = worded[codes]
    owners, codes = owners[kept].astype(np.int64), codes[kept]
    distinct = np.unique(owners * len(worded) + codes) // max(1, len(worded))
    n = len(texts)
    return np.bincount(owners, minlength=n) - np.bincount(distinct, minlength=n)


def repeated_words(split: wd.Words) -> np.ndarray:
    """Words in windows that stand in their text twice or more."""
    owners = split.owners
    at = np.flatnonzero(wd.window_starts(split.bounds, REPEATED_WINDOW))
    hashes = wd.window_hashes(split.hashes(), REPEATED_WINDOW)[at]
    _, which, count = np.unique(wd.mixed(hashes + owners[at].astype(np.uint64) * wd.ROLL), return_inverse=True, return_counts=True)
    starts = np.zeros(len(split.codes), bool)
    starts[at] = count[which] > 1
    return np.bincount(owners[wd.covered(starts, REPEATED_WINDOW)], minlength=len(split.bounds) - 1)


def count_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns besides ``text``, and ``COUNTS`` of each text."""
    byte = np.arange(256)
    symbol, blank = np.isin(byte, list(SYMBOLS)), np.isin(byte, list(BLANKS))
    first_byte = (byte & 0xC0) != 0x80  # each character has one
    for batch in batches:
        for part in wd.small_batches([batch]):
            texts = pa.concat_arrays([pc.fill_null(part.column("text"), "")])
            split = wd.split_words(texts)
            counts = [
                split.counts,
                sums_per_text(texts, first_byte & ~blank),
                sums_per_text(texts, symbol),
                repeated_lines(texts),
                repeated_words(split),
            ]
            other = [c for c in part.schema.names if c != "text"]
            columns = [part.column(c) for c in other] + [pa.array(c.astype(np.int64)) for c in counts]
            yield pa.RecordBatch.from_arrays(columns, [*other, *COUNTS])
