"""Patched frame-of-reference packing of token ids.

Ids are packed in blocks of 128. A block stores its smallest id and the
distances to it, each in as many bits as a chosen percentile of the distances
needs. Larger distances are patched: their upper bits stand in an exception
list. An index holds where each block starts, so any run of ids can be read
without unpacking those before it.

Layout, little-endian: magic ``PFR1``; counts of ids, blocks and exceptions
(uint32 each); per block the smallest id (uint32), the byte at which it starts
(uint32) and the number of exceptions before it (uint32); per block the bit
width (uint8); per exception the place in its block (uint8) and the upper bits
(uint32, after padding to 4 bytes); the packed distances.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"PFR1"
BLOCK = 128
PERCENTILE = 90


def pack(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Pack unsigned 32-bit ids. An empty array packs to a bare header."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.append(ids, np.repeat(ids[-1:], blocks * BLOCK - len(ids))).astype(np.uint32).reshape(blocks, BLOCK)
    low = padded.min(axis=1, initial=np.uint32(2**32 - 1)) if blocks else np.zeros(0, np.uint32)
    far = padded - low[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    usual = np.partition(far, rank, axis=1)[:, rank] if blocks else low
    width = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    upper = far.astype(np.uint64) >> width[:, None].astype(np.uint64)
    block, place = np.nonzero(upper)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))])
    packed = np.zeros(starts[-1], np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        at = np.flatnonzero(width == w)
        raw = far[at].astype(">u4").view(np.uint8).reshape(len(at), BLOCK, 4)
        bits = np.unpackbits(raw, axis=2)[:, :, 32 - w :]
        packed[starts[at][:, None] + np.arange(BLOCK // 8 * w)] = np.packbits(bits.reshape(len(at), -1), axis=1)
    before = np.searchsorted(block, np.arange(blocks))
    padding = b"\0" * (-(blocks + len(block)) % 4)
    return b"".join(
        [
            MAGIC,
            struct.pack("<3I", len(ids), blocks, len(block)),
            low.astype("<u4").tobytes(),
            starts[:-1].astype("<u4").tobytes(),
            before.astype("<u4").tobytes(),
            width.tobytes(),
            place.astype(np.uint8).tobytes(),
            padding,
            upper[block, place].astype("<u4").tobytes(),
            packed.tobytes(),
        ]
    )


def unpack(data: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``end``; only their blocks are unpacked."""
    if data[:4] != MAGIC:
        raise ValueError("not a block of packed token ids")
    n, blocks, exceptions = struct.unpack_from("<3I", data, 4)
    end = n if end is None else min(end, n)
    if start >= end:
        return np.zeros(0, np.uint32)
    low, starts, before = np.frombuffer(data, "<u4", 3 * blocks, 16).reshape(3, blocks)
    at = 16 + 12 * blocks
    width = np.frombuffer(data, np.uint8, blocks, at)
    place = np.frombuffer(data, np.uint8, exceptions, at + blocks)
    at += blocks + exceptions + -(blocks + exceptions) % 4
    upper = np.frombuffer(data, "<u4", exceptions, at)
    packed = np.frombuffer(data, np.uint8, offset=at + 4 * exceptions)
    first, last = start // BLOCK, -(-end // BLOCK)
    far = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[first:last]).tolist():
        if w:
            own = np.flatnonzero(width[first:last] == w)
            raw = packed[starts[first + own].astype(np.int64)[:, None] + np.arange(BLOCK // 8 * w)]
            bits = np.zeros((len(own), BLOCK, 32), np.uint8)
            bits[:, :, 32 - w :] = np.unpackbits(raw, axis=1).reshape(len(own), BLOCK, w)
            far[own] = np.packbits(bits, axis=2).view(">u4")[:, :, 0]
    lo, hi = before[first], before[last] if last < blocks else exceptions
    block = np.repeat(np.arange(blocks), np.diff(np.append(before, exceptions)))[lo:hi]
    far[block - first, place[lo:hi]] |= upper[lo:hi] << width[block].astype(np.uint32)
    ids = (far + low[first:last, None]).ravel()
    return ids[start - first * BLOCK : end - first * BLOCK]
