"""Texts of an Arrow column as byte arrays, and hashes of any span of them.

Span hashes are polynomial in an odd base modulo 2**64. With the running sums of a text's
bytes, the hash of a span of any length costs one subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0xD1342543DE82EF95
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and where each row starts (one entry more than rows). Null: empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    at = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def row_runs(starts: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of whole rows with at most ``limit`` bytes; a longer row is a run of its own."""
    low = 0
    while low < len(starts) - 1:
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + limit, "right")) - 1)
        yield low, high
        low = high


def _powers(kind: str, n: int) -> np.ndarray:
    if len(_POWERS[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        table = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        table[0] = 1
        _POWERS[kind] = np.multiply.accumulate(table)
    return _POWERS[kind][:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random-looking 64-bit value per byte.
BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def running_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers("up", max(1, len(values)))[: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal spans get equal hashes wherever they lie."""
    return scramble((sums[ends] - sums[starts]) * _powers("down", len(sums))[starts])
