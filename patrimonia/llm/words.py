"""Words of Arrow text columns as numpy arrays.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Words get a 64-bit hash that depends on the
word alone, so hashes made by different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ROLL = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)
# Bytes of text that a worker turns into arrays at a time. The arrays take many
# times that, and workers keep the memory that they once had.
TEXT_AT_ONCE = 1 << 20


@dataclass
class Words:
    """Words of several texts, one after another.

    ``codes`` are positions in ``vocabulary``; the words of text ``i`` are
    ``codes[bounds[i]:bounds[i + 1]]``.
    """

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        names = self.vocabulary.to_numpy(zero_copy_only=False)
        if not len(names):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(names, categorize=False)[self.codes]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; a null text has none. ``lower`` maps A-Z to a-z."""
    filled = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(filled) if lower else filled)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    blank = pc.index(encoded.dictionary, "").as_py()  # leading and trailing space
    kept = codes != blank
    before = np.concatenate([[0], np.cumsum(kept)])
    return Words(codes[kept], before[edges], encoded.dictionary)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``width`` word hashes, modulo 2**64."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= ROLL
        out += hashes[i : i + n]
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Whether ``width`` words of one text start at each word position."""
    position = np.arange(bounds[-1])
    return position + width <= np.repeat(bounds[1:], np.diff(bounds))


def covered(starts: np.ndarray, width: int) -> np.ndarray:
    """Words that lie in a window of ``width`` words starting where ``starts``
    is true; windows must not cross texts."""
    change = np.zeros(len(starts) + 1, np.int32)
    at = np.flatnonzero(starts)
    change[at] += 1
    change[at + width] -= 1
    return np.cumsum(change[:-1]) > 0


def cut_at_spaces(texts: pa.Array, whole_runs: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before each space that a visible character follows, and the
    bounds of each text's pieces.

    Tokenizers start a new word at such a space whatever stands around it, so
    the pieces can be encoded one by one, and equal pieces once. With
    ``whole_runs`` the cuts are before each run of spaces instead, for
    vocabularies whose pieces hold spaces only at their start.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8)[: offsets[-1]]
    # Bytes that can begin a white-space character: controls, space, and the
    # lead bytes of U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
    blank = (np.arange(256) <= 32) | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
    begins = np.zeros(len(raw) + 1, bool)
    if whole_runs:
        begins[1:-1] = (raw[1:] == 32) & (raw[:-1] != 32)
    else:
        begins[:-2] = (raw[:-1] == 32) & ~blank[raw[1:]]
    begins[np.maximum(offsets[1:] - 1, 0)] = False
    begins[offsets] = True
    begins[-1] = False
    begins[: offsets[0]] = False
    at = np.flatnonzero(begins).astype(np.int32)
    cuts = pa.py_buffer(np.append(at, offsets[-1]).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.string(), len(at), [None, cuts, data]), np.searchsorted(at, offsets)


def laid_out(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay out the runs of ``values`` numbered in ``codes`` one after another.
    Also gives where each starts, and the end."""
    lengths = sizes[codes]
    bounds = np.append(0, np.cumsum(lengths))
    return values[np.repeat(starts[codes] - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds


class KnownWords:
    """The ids of words that a worker has encoded before, up to a limit, so
    that the common words of a corpus aren't encoded in every batch."""

    def __init__(self, limit: int = 500_000) -> None:
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts = self.sizes = np.zeros(0, np.int64)

    def encode(self, words: pa.Array, make: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
        """Ids, and where those of each word start and how many they are.
        ``make`` gives the ids of new words one after another, and their
        numbers."""
        if len(self.keys) > self.limit:
            self.forget()
        keys = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) if len(words) else self.keys[:0]
        at = np.searchsorted(self.keys, keys)
        hit = np.append(self.keys, 0)[at] == keys
        hit &= at < len(self.keys)
        new = np.flatnonzero(~hit)
        ids, counts = make(words.take(pa.array(new)))
        first = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[hit], sizes[hit] = self.starts[at[hit]], self.sizes[at[hit]]
        starts[new], sizes[new] = first, counts
        order = new[np.argsort(keys[new])]
        places = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, places, keys[order])
        self.starts = np.insert(self.starts, places, starts[order])
        self.sizes = np.insert(self.sizes, places, sizes[order])
        return self.ids, starts, sizes


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, so that a
    batch of very long texts does not multiply in memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        yield from cut_batch(batch, sizes, limit)


def give_back() -> None:
    """Return memory that Arrow keeps for later to the system."""
    pa.default_memory_pool().release_unused()


def lean(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, with the memory that Arrow keeps for later given back after
    each batch. Workers stay alive between stages and would hold on to it."""

    def wrapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in run(batches):
            yield out
            give_back()
        give_back()

    return wrapped


def cut_batch(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose rows have about ``limit`` in sum of ``sizes``."""
    part = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
