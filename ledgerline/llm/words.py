"""Vectorised word splitting and hashing of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased. Words are identified by 64-bit keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

LONG_WORD = 64
#: Texts handled at once; splitting and hashing them takes many times their size.
TOGETHER_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX
    keys = (keys ^ (keys >> np.uint64(29))) * _ODD
    return keys ^ (keys >> np.uint64(32))


def hash_slices(data: bytes | np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of the buffer, eight bytes at a time.

    Slices longer than 64 bytes, which are rare, are hashed one by one.
    """
    padded = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)])
    eight = np.ndarray((max(0, len(padded) - 7),), "<u8", padded.data, strides=(1,))
    keys = lengths.astype(np.uint64) * _ODD
    short = np.flatnonzero(lengths <= LONG_WORD)
    for at in range(0, LONG_WORD, 8):
        short = short[lengths[short] > at]
        if not len(short):
            break
        part = eight[starts[short] + at] & _MASKS[np.minimum(lengths[short] - at, 8)]
        keys[short] = mixed(keys[short] ^ part)
    for i in np.flatnonzero(lengths > LONG_WORD):
        keys[i] = xxhash.xxh64_intdigest(padded[starts[i] : starts[i] + lengths[i]].tobytes())
    return mixed(keys)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about TOGETHER_BYTES, or of one longer text."""
    for batch in batches:
        rows = max(1, batch.num_rows * TOGETHER_BYTES // max(batch.nbytes, 1))
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words of the texts in order, and each text's number of words.

    A null text has no words.
    """
    rows = pc.fill_null(texts.cast(pa.large_binary()), b"")
    data = np.frombuffer(b"\n".join(rows.to_pylist()), np.uint8)
    ends = np.cumsum(pc.binary_length(rows).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, stops = edges[::2], edges[1::2]
    before = np.concatenate([[0], np.searchsorted(starts, ends)])
    return hash_slices(data, starts, stops - starts), np.diff(before)
