"""Words of Arrow text columns as numpy arrays: where they lie and 64-bit hashes of them.

A word is a run of bytes other than the space and the control characters tab to carriage return. All of
these separators are single bytes in UTF-8, so words are found on the encoded text without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[32, *range(9, 14)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)

#: Bytes of text turned into arrays at a time; a longer document is handled alone.
SLICE_BYTES = 2 << 20
#: The same for steps that need many times the text in memory.
SMALL_SLICE = 256 << 10


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    values = (values ^ (values >> HALF)) * MIX2
    values = (values ^ (values >> HALF)) * MIX
    return values ^ (values >> HALF)


@dataclass
class Words:
    """The words of some documents; document ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """One hash per word, made from eight bytes at a time."""
        lengths = self.ends - self.starts
        out = mixed(lengths.astype(np.uint64) + np.uint64((seed * int(MIX2) + int(MIX)) % 2**64))
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray((len(self.data) + 1,), "<u8", buffer=padded, strides=(1,))
        todo, done = np.arange(len(lengths)), 0
        while len(todo):
            left = np.minimum(lengths[todo] - done, 8).astype(np.uint64)
            chunk = eights[self.starts[todo] + done] & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * left))
            out[todo] = mixed(out[todo] ^ chunk)
            done += 8
            todo = todo[lengths[todo] > done]
        return out


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """The words of a string array; null texts have none. ``lower`` folds the letters A to Z first."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_WORD[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders + 1]
    stops[borders - 1] = inside[borders]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``size`` bytes of text, or one longer row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = np.cumsum(lengths, dtype=np.int64), 0
    while begin < len(lengths):
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + size, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring entries, by the entry that it starts at."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, width):
        out = out * MIX + hashes[k : k + count]
        out ^= out >> HALF
    return mixed(out)
