"""Arrow batches of texts: bounded slices, list columns and word hashes.

Texts arrive in Arrow batches of a fixed number of rows, so one batch can be
large when the texts are.  ``text_slices`` cuts it into slices of bounded size
(a single longer text stays whole), which keeps the memory of the operators
that follow independent of how long the texts happen to be.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

#: The white space that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each slice of the batches with its texts as UTF-8 (NULL as empty)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column_no = batch.schema.get_field_index(column)
        texts = batch.column(column_no).cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8))
        group = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(lo, hi - lo), [t or b"" for t in texts.slice(lo, hi - lo).to_pylist()]


def make_room(table: dict, most: int) -> None:
    """When a table of remembered words is full, keep its first quarter: what
    is met first is mostly what is frequent."""
    if len(table) >= most:
        for key in list(table)[most // 4:]:
            del table[key]


def int_lists(packed: list[bytes], dtype=np.int32) -> pa.Array:
    """A list column from the packed little-endian integers of each row."""
    width = np.dtype(dtype).itemsize
    offsets = np.zeros(len(packed) + 1, np.int32)
    np.cumsum([len(p) // width for p in packed], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype)))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


class Words:
    """The words of several texts with a 64-bit hash each.

    ``start`` and ``end`` are byte positions in ``data``, the joined texts;
    ``first[i]:first[i + 1]`` are the words of text ``i``.  A word's hash
    depends on its bytes only (on their lower-case form for A-Z with
    ``lower``), so it is the same on every machine.
    """

    def __init__(self, texts: list[bytes], lower: bool = False):
        joined = b" ".join(texts) + b" "
        self.data = np.frombuffer(joined, np.uint8)
        blank = _IS_BLANK[self.data]
        edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        if not blank[0]:
            edge = np.concatenate([[0], edge])
        self.start, self.end = edge[::2], edge[1::2]
        self.text_start = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=self.text_start[1:])
        self.first = np.searchsorted(self.start, self.text_start)
        if len(_POWERS[0]) < len(self.data):
            _POWERS[:] = [_powers(b, len(self.data)) for b in (_BASE, _INVERSE)]
        sums = np.zeros(len(self.data) + 1, np.uint64)
        codes = (_LOWER_CODES if lower else _BYTE_CODES)[self.data]
        np.cumsum(codes * _POWERS[0][:len(codes)], out=sums[1:])
        self.hash = _mix((sums[self.end] - sums[self.start]) * _POWERS[1][self.start])

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``n`` consecutive words of one text, and where each
        text's shingles begin.  A text with fewer words, but not none, is one
        shingle."""
        counts = np.diff(self.first)
        k = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(k)])
        at = np.arange(bounds[-1]) + np.repeat(self.first[:-1] - bounds[:-1], k)
        short = np.repeat(np.minimum(counts, n), k)
        out = np.zeros(len(at), np.uint64)
        for i in range(n):
            word = self.hash[np.minimum(at + i, len(self.hash) - 1)] if len(at) else out
            out = np.where(i < short, _mix(out * np.uint64(_BASE) + word + np.uint64(i + 1)), out)
        return out, bounds
