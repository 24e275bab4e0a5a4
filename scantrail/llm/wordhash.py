"""Words of whole texts and their 64-bit hashes, found by array operations on UTF-8 bytes."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scantrail.llm.common import text_bytes

BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes of text, for which powers are kept.
USUAL = 1 << 20


class Words(NamedTuple):
    """Hash of each word, the row that it stands in, and the first word of each row."""

    hashes: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, factor, np.uint64)))
        for factor in (BASE, pow(BASE, -1, 1 << 64))
    )


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(USUAL)


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64. A worker keeps
    those for texts of usual length; those for longer ones are made anew each time."""
    return tuple(table[:n] for table in _usual_powers()) if n <= USUAL else _powers(n)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_runs(data: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` bytes."""
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[1:], out=sums[1:])
    return mixed((sums[n:] - sums[:-n]) * down[: len(data) + 1 - n])


def byte_class(members: bytes) -> np.ndarray:
    """A table that tells for each byte whether it belongs to ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: A-Z become a-z; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words_of(column: pa.Array, inside: np.ndarray) -> Words:
    """Split texts in runs of the bytes that ``inside`` marks, after lower-casing
    A-Z. Nulls have no words; no word spans two texts."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    part = np.zeros(len(data) + 2, bool)
    part[1:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(part[1:-1] & (~part[:-2] | edge[:-1]))
    stops = np.flatnonzero(part[1:-1] & (~part[2:] | edge[1:])) + 1
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[1:], out=sums[1:])
    hashes = mixed((sums[stops] - sums[starts]) * down[starts])
    firsts = np.searchsorted(starts, bounds)
    return Words(hashes, np.repeat(np.arange(len(bounds) - 1), np.diff(firsts)), firsts)


def grams(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``k`` consecutive words of a row, and the index of their first word."""
    n = max(0, len(words.hashes) - k + 1)
    at = np.flatnonzero(words.rows[:n] == words.rows[k - 1 : k - 1 + n])
    value = np.zeros(len(at), np.uint64)
    for i in range(k):
        value = value * np.uint64(BASE) + words.hashes[at + i]
    return mixed(value), at
