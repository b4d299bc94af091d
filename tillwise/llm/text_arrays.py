"""Text columns as NumPy arrays: chunks of bounded size, word positions, substring hashes.

Functions here run inside Spark tasks on Arrow batches.  A chunk is the texts of
some rows laid end to end as UTF-8 bytes, with the offset of each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a single longer text makes a larger chunk.
CHUNK_BYTES = 2 << 20

#: Space, and the control characters from tab to carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with the bytes and offsets of their texts; a null text is empty."""
    texts = batch.column(batch.schema.get_field_index(column))
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        stop = min(len(texts), max(start + 1, stop))
        yield (batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
               offsets[start:stop + 1] - offsets[start])
        start = stop


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word is a run without ASCII white space inside one text."""
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the ascending ``positions`` lie in each text."""
    return np.diff(np.searchsorted(positions, offsets))


class SubstringHashes:
    """64-bit polynomial hashes of any substring, from running totals over the bytes."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        kind = SubstringHashes
        if len(kind._powers) <= len(data):
            n = max(len(data), CHUNK_BYTES) + 1
            kind._powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
            kind._inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _INVERSE)]), dtype=np.uint64)
        self._totals = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * kind._powers[:len(data)], out=self._totals[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._totals[ends] - self._totals[starts]) * self._inverses[starts]
        value ^= (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return mixed(value)


def mixed(value: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which of them are not the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later
