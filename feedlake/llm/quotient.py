"""Counting quotient filters: compact, lossless counters for short sequences of numbers.

A key is three numbers of ``bits`` bits (the last may be 0, for pairs). An
invertible mixing of its bits spreads keys evenly. The leading bits of the mixed
key, the quotient, name the row that holds it; only the remainder is stored, so
a key takes few bytes and can be restored in full. Filters are sorted, so
filters of several parts of the data merge into one by adding equal keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Columns of stored filters: one row for each quotient.
ROWS = "quotient long, high binary, low binary, n binary"
#: Keys that a task holds before it passes them on.
HELD = 1 << 21
_A, _B = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

Keys = tuple[np.ndarray, np.ndarray, np.ndarray]


def _sorted(high: np.ndarray, low: np.ndarray, n: np.ndarray) -> Keys:
    """Each key once, in order, with its summed count."""
    order = np.lexsort((low, high))
    high, low, n = high[order], low[order], n[order]
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    start = np.flatnonzero(new)
    return high[start], low[start], np.add.reduceat(n, start) if len(start) else n


def merge(filters: list[Keys]) -> Keys:
    """One filter with the counts of all."""
    return _sorted(*(np.concatenate(c) for c in zip(*filters)))


class Layout:
    """How keys of ``3 * bits`` bits are mixed and split; ``quotient_bits`` sets the number of rows."""

    def __init__(self, bits: int, quotient_bits: int):
        if bits > 32:
            raise ValueError("numbers have more than 32 bits")
        self.bits, self.wide = np.uint64(bits), 2 * bits
        self.mask, self.low_mask = np.uint64((1 << self.wide) - 1), np.uint64((1 << bits) - 1)
        self.half = np.uint64(max(bits, 1))
        self.rest = np.uint64(max(self.wide - quotient_bits, 0))
        self.rest_mask = np.uint64((1 << int(self.rest)) - 1)
        self.widths = (int(self.rest) + 7) // 8 or 1, (bits + 7) // 8

    def _spread(self, x: np.ndarray) -> np.ndarray:
        mixed = (x + np.uint64(1)) * np.uint64(_B)
        return mixed ^ (mixed >> np.uint64(32))

    def mix(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixed key as its upper ``2 * bits`` and its lower ``bits`` bits."""
        high = (((first << self.bits) | second) + self._spread(third)) & self.mask
        high = (high * np.uint64(_A)) & self.mask
        high ^= high >> self.half
        high = (high * np.uint64(_B)) & self.mask
        return high, (third ^ self._spread(high)) & self.low_mask

    def restore(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The three numbers of mixed keys."""
        third = (low ^ self._spread(high)) & self.low_mask
        back = lambda x, factor: (x * np.uint64(pow(factor, -1, 1 << 64))) & self.mask
        pair = back(high, _B)
        pair ^= pair >> self.half
        pair = (back(pair, _A) - self._spread(third)) & self.mask
        return pair >> self.bits, pair & self.low_mask, third

    def count(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> Keys:
        """A filter of the given keys, repeats counted."""
        return _sorted(*self.mix(first, second, third), np.ones(len(first), np.int64))

    def rows(self, keys: Keys) -> pa.RecordBatch:
        """A filter as rows to store."""
        high, low, n = keys
        quotient = high >> self.rest
        start = np.flatnonzero(np.diff(quotient, prepend=quotient[:1] + np.uint64(1)))
        ends = np.append(start, len(high))

        def column(values: np.ndarray, width: int) -> pa.Array:
            data = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
            return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(data)])

        columns = [column(high & self.rest_mask, self.widths[0]), column(low, self.widths[1]), column(n, 8)]
        return pa.RecordBatch.from_arrays([pa.array(quotient[start].astype(np.int64)), *columns], ["quotient", "high", "low", "n"])

    def keys(self, rows: pa.RecordBatch) -> Keys:
        """The keys of stored rows, not yet merged."""

        def values(column: pa.Array, width: int) -> np.ndarray:
            offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].reshape(-1, width)
            full = np.zeros((len(data), 8), np.uint8)
            full[:, :width] = data
            return full.view("<u8").ravel()

        sizes = np.diff(np.frombuffer(rows.column(3).buffers()[1], np.int32)[rows.column(3).offset :][: rows.num_rows + 1]) // 8
        quotient = np.repeat(np.asarray(rows.column(0)).astype(np.uint64), sizes)
        high = values(rows.column(1), self.widths[0]) | (quotient << self.rest)
        return high, values(rows.column(2), self.widths[1]), values(rows.column(3), 8).astype(np.int64)

    def gather(self, filters: Iterator[Keys]) -> Iterator[pa.RecordBatch]:
        """Merge a task's filters and pass them on as rows whenever they hold many keys."""
        held, size = [], 0
        for keys in filters:
            held.append(keys)
            size += len(keys[0])
            if size >= HELD:
                merged = merge(held)
                held, size = [merged], len(merged[0])
                if size >= HELD // 2:
                    yield self.rows(merged)
                    held, size = [], 0
        if size:
            yield self.rows(merge(held))

    def at_least(self, least: int):
        """A function from batches of rows in order of their quotients to the numbers of keys counted ``least`` times or more."""

        def found(keys: Keys) -> pa.RecordBatch:
            often = keys[2] >= least
            numbers = self.restore(keys[0][often], keys[1][often])
            return pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int64)) for x in numbers), pa.array(keys[2][often])], ["first", "second", "third", "n"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = None
            for rows in batches:
                if not rows.num_rows:
                    continue
                merged = merge([self.keys(rows)] if held is None else [held, self.keys(rows)])
                # The last quotient may go on in the next batch.
                cut = np.searchsorted(merged[0] >> self.rest, merged[0][-1] >> self.rest)
                yield found(tuple(c[:cut] for c in merged))
                held = tuple(c[cut:] for c in merged)
            if held is not None:
                yield found(held)

        return run
