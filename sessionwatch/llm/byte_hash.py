"""Hashes of many substrings of one byte buffer at once, in NumPy.

With prefix sums H of t[b_i] * P^i (mod 2^64), the substring [s, e) has the
hash (H[e] - H[s]) * P^-s, so every word, shingle or window costs two reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)
_LETTERS = np.random.default_rng(20240607).integers(0, 1 << 64, size=256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """P^0..P^(n-1) and their inverses, kept between calls."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 18)
        for i, base in enumerate((_P, _P_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * powers(len(data))[0], out=sums[1:])
    return sums


def spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def text_runs(batch: pa.RecordBatch, column: str = "text",
              most: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``most`` bytes; null texts are empty.

    Yields first row, end row, the run's bytes and its row borders in them.
    """
    col = batch.column(column).fill_null("").cast(pa.large_string())
    if not len(col):
        return
    _, borders, values = col.buffers()
    borders = np.frombuffer(borders, np.int64)[col.offset:col.offset + len(col) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(col):
        end = int(np.searchsorted(borders, borders[row] + most, "right")) - 1
        end = min(len(col), max(end, row + 1))
        yield row, end, data[borders[row]:borders[end]], borders[row:end + 1] - borders[row]
        row = end
