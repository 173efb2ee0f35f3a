"""Subword encoding by the merges of a vocabulary, and decoding.

The distinct words of many texts are encoded together. They start as single
characters. In each round every word joins the two neighbours that make its
best-ranked piece, until no neighbours make one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from patrimonia.llm import words as wd
from patrimonia.llm.storage import read_table

MODEL = "piece_bpe_32k.model"
SPACE = 0x2581  # stands for a space in pieces
NO_PIECE = 0x110000  # a code beyond all characters
CHARACTERS = 250_000  # merged at a time
LONG_WORD = 64  # characters from which a word is merged by itself
DECODED_IDS = 1_000_000  # decoded at a time


@dataclass
class Pieces:
    """Sorted hashes of the pieces of a vocabulary with the id and score of
    each, the scores by text, the ids of the 256 single bytes, and the bytes of
    every id."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    by_text: dict[str, float]
    byte_ids: np.ndarray
    content: np.ndarray
    sizes: np.ndarray
    known: wd.KnownWords = field(default_factory=wd.KnownWords)

    def __post_init__(self) -> None:
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.upper = np.zeros(1 << 20, bool)  # the upper bits of all keys
        self.upper[self.keys >> np.uint64(44)] = True
        self.neighbours = {p[i : i + 2] for p in self.by_text for i in range(len(p) - 1)}
        self.powers = wd.ROLL ** np.arange(max(map(len, self.by_text)) + 1, dtype=np.uint64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their places among the keys."""
        likely = np.flatnonzero(self.upper[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
        hit = self.keys[at] == hashes[likely]
        return likely[hit], at[hit]


def read_pieces(model_file: str) -> Pieces:
    """Read a merge-based vocabulary with single-byte pieces. The scores rank
    its pieces: the higher, the sooner it is made."""
    model = SentencePieceProcessor(model_file=model_file)
    usual, content, byte_ids = {}, [], np.zeros(256, np.int32)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            content.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            content.append(b"")
        else:
            usual[i] = piece
            content.append(piece.replace(chr(SPACE), " ").encode())
    keys = np.array([substring_hash(p) for p in usual.values()], np.uint64)
    order = np.argsort(keys)
    ids = np.array(list(usual), np.int32)[order]
    scores = np.array([model.get_score(int(i)) for i in ids])
    by_text = {usual[i]: score for i, score in zip(ids.tolist(), scores.tolist())}
    flat = np.frombuffer(b"".join(content), np.uint8)
    return Pieces(keys[order], ids, scores, by_text, byte_ids, flat, np.array([len(c) for c in content]))


def substring_hash(text: str) -> np.uint64:
    return wd.window_hashes(character_codes(np.frombuffer(text.encode("utf-32-le"), np.uint32)), len(text))[0]


def character_codes(characters: np.ndarray) -> np.ndarray:
    """Codes from 1, since a leading 0 would not change a hash."""
    return characters.astype(np.uint64) + np.uint64(1)


def encode_words(pieces: Pieces, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after another, and the number of ids per word."""
    text = words.to_pylist()
    sizes = np.array([len(w) for w in text], np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHARACTERS)) + 1
    parts = [merged_pieces(pieces, [text[i] for i in own], sizes[own]) for own in np.split(np.arange(len(text)), cuts)]
    ids, counts = zip(*parts)
    return np.concatenate(ids), np.concatenate(counts)


def merged_pieces(pieces: Pieces, words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``encode_words``, all at once."""
    plain = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    codes = character_codes(np.where(plain == 32, SPACE, np.where(plain == SPACE, NO_PIECE, plain)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    taken = np.ones(len(codes), np.int64)  # the length of the piece that starts here
    merge_short_words(pieces, codes, owner, np.flatnonzero(sizes[owner] < LONG_WORD), taken)
    starts = np.cumsum(sizes) - sizes
    for i in np.flatnonzero(sizes >= LONG_WORD):
        taken[starts[i] : starts[i] + sizes[i]] = merge_long_word(pieces, words[i])

    at = np.flatnonzero(taken)
    owner, hashes = owner[at], np.zeros(len(at), np.uint64)
    for n in range(taken.max(initial=0)):
        more = np.flatnonzero(taken[at] > n)
        hashes[more] = hashes[more] * wd.ROLL + codes[at[more] + n]
    ids = np.full(len(at), -1, np.int32)
    hit, found = pieces.find(wd.mixed(hashes))
    ids[hit] = pieces.ids[found]
    spelled = np.flatnonzero(ids < 0)
    if len(spelled):
        distinct, which = np.unique(plain[at[spelled]], return_inverse=True)
        letters = [chr(c).encode() for c in distinct]
        flat = pieces.byte_ids[np.frombuffer(b"".join(letters), np.uint8)]
        runs, sizes_of = np.append(flat, ids), np.append([len(x) for x in letters], np.ones(len(ids), np.int64))
        codes = np.arange(len(ids)) + len(letters)
        codes[spelled] = which
        ids, bounds = wd.laid_out(runs, np.cumsum(sizes_of) - sizes_of, sizes_of, codes)
        owner = np.repeat(owner, np.diff(bounds))
    return ids, np.bincount(owner, minlength=len(sizes))


def merge_short_words(pieces: Pieces, codes: np.ndarray, owner: np.ndarray, at: np.ndarray, taken: np.ndarray) -> None:
    """Merge the characters at the places ``at``, and note in ``taken`` how long
    each piece is, or 0 where none starts. Each round makes one merge in every
    word, the first of the best, since a merge can offer a better one."""
    hashes, owner = codes[at], owner[at]

    def joined(left: np.ndarray) -> np.ndarray:
        return hashes[left] * pieces.powers[taken[at[left + 1]]] + hashes[left + 1]

    def rate(left: np.ndarray) -> None:
        score[left] = -np.inf
        left = left[left + 1 < len(at)]
        left = left[owner[left] == owner[left + 1]]
        hit, found = pieces.find(wd.mixed(joined(left)))
        score[left[hit]] = pieces.scores[found]

    score = np.empty(len(at))
    rate(np.arange(len(at)))
    while len(at):
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        best = np.repeat(np.maximum.reduceat(score, first), np.diff(np.append(first, len(at))))
        kept = best > -np.inf
        left = np.flatnonzero(kept & (score == best))
        left = left[np.diff(owner[left], prepend=-1) > 0]
        hashes[left] = joined(left)
        taken[at[left]] += taken[at[left + 1]]
        taken[at[left + 1]] = 0
        kept[left + 1] = False
        left = (np.cumsum(kept) - 1)[left]
        at, owner, hashes, score = at[kept], owner[kept], hashes[kept], score[kept]
        rate(np.append(left, left[left > 0] - 1))


def merge_long_word(pieces: Pieces, word: str) -> np.ndarray:
    """The length of the piece that starts at each character, or 0.

    The merges wait in a heap, so the time hardly grows faster than the word.
    Characters that are neighbours in no piece part the word beforehand.
    """
    text = word.replace(chr(SPACE), "\0").replace(" ", chr(SPACE))
    cuts = [i for i in range(1, len(text)) if text[i - 1 : i + 1] not in pieces.neighbours]
    taken = np.ones(len(text), np.int64)
    for start, end in zip([0, *cuts], [*cuts, len(text)]):
        if end - start > 1:
            taken[start:end] = merge_by_heap(pieces.by_text, text[start:end])
    return taken


def merge_by_heap(scores: dict[str, float], text: str) -> list[int]:
    size, before = [1] * len(text), list(range(-1, len(text)))  # before[i]: where the piece that ends at i starts

    def merge(left: int) -> tuple[float, int, int] | None:
        """What the pieces from ``left`` on would make."""
        right = left + size[left]
        if left < 0 or right == len(text):
            return None
        end = right + size[right]
        score = scores.get(text[left:end])
        return None if score is None else (-score, left, end)

    heap = [m for m in map(merge, range(len(text))) if m]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = left + size[left]
        if size[left] and right < end and right + size[right] == end:
            size[left], size[right], before[end] = end - left, 0, left
            for m in (merge(left), merge(before[left])):
                if m:
                    heappush(heap, m)
    return size


def encode_texts(pieces: Pieces, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and the bounds of each text's ids."""
    texts = pc.fill_null(texts, "")
    marked = pc.binary_join_element_wise(pa.scalar(" "), texts, "")
    parts, bounds = wd.cut_at_spaces(pc.if_else(pc.equal(texts, ""), "", marked), whole_runs=True)
    words = parts.dictionary_encode()
    found = pieces.known.encode(words.dictionary, lambda new: encode_words(pieces, new))
    ids, starts = wd.laid_out(*found, words.indices.to_numpy(zero_copy_only=False))
    return ids, starts[bounds]


def decode_texts(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts whose ids lie between ``bounds``."""
    content, starts = wd.laid_out(pieces.content, pieces.starts, pieces.sizes, ids)
    offsets = pa.py_buffer(starts[bounds].astype(np.int32).tobytes())
    marked = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, offsets, pa.py_buffer(content)])
    return pc.replace_substring_regex(marked, r"\A ", "", max_replacements=1)


def encoded(pieces) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wd.small_batches([batch], limit=wd.TEXT_AT_ONCE):
                ids, bounds = encode_texts(pieces.value, part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "piece_ids"])

    return run


def decoded(pieces) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("piece_ids")).to_numpy(zero_copy_only=False)
            for part in wd.cut_batch(batch, sizes, DECODED_IDS):
                lists = part.column("piece_ids")
                bounds = lists.offsets.to_numpy()
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                columns = [part.column("doc_id"), lists, decode_texts(pieces.value, ids, bounds - bounds[0])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece_ids", "text"])

    return run


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``piece_ids``, those that the vocabulary's own encoder
    gives to the whole text with a space before it.

    Characters outside the vocabulary are spelled in bytes. So is U+2581, which
    stands for a space in pieces and would come back as one; thus every text
    comes back when decoded. Null and empty texts have no ids.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(wd.lean(encoded(pieces)), "doc_id long, piece_ids array<int>")


def decode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``piece_ids`` and the ``text`` that they spell."""
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))
    return docs.select("doc_id", "piece_ids").mapInArrow(wd.lean(decoded(pieces)), "doc_id long, piece_ids array<int>, text string")


def encode_and_decode(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Each document's ids, their number, and the length and CRC-32 of the text
    that they decode to."""
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], MODEL)
    back = decode_documents(encode_documents(docs, file), file)
    crc = F.crc32(F.col("text").cast("binary"))
    return back.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.length("text").alias("decoded_chars"), crc.alias("decoded_crc32"))


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the stored documents, and a digest of the decoded texts."""
    return encode_and_decode(read_table(spark, folder, "documents"))
