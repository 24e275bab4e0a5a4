"""Simple-8b coding of token ids in 64-bit words, encoded and decoded by array operations.

The top four bits of a word are its selector; the other 60 hold as many ids as
the selector says, lowest bits first. Selector 15 is an escape: the word holds
the index of a value too wide for 60 bits in a table of literals. Ids are coded
in blocks of ``BLOCK``, and no word spans two blocks, so that a reader can start
at any block from the offset of its first word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 128
#: Ids in a word and bits for each, by selector; 15 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0, 60])
ESCAPE = 15
USED = [s for s in range(15) if COUNTS[s]]


class Packed(NamedTuple):
    """Coded ids: words, the first word of each block, and escaped literals."""

    words: np.ndarray
    block_starts: np.ndarray
    literals: np.ndarray


def bit_widths(values: np.ndarray) -> np.ndarray:
    """Bits that each unsigned value needs (1 for zero)."""
    width = np.ones(len(values), np.uint8)
    rest = values.astype(np.uint64)
    for step in (32, 16, 8, 4, 2, 1):
        high = rest >> np.uint64(step)
        large = high > 0
        width[large] += step
        rest = np.where(large, high, rest)
    return width


def _selectors(width: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs most ids from there on."""
    n = len(width)
    left = BLOCK - np.arange(n) % BLOCK
    left = np.minimum(left, n - np.arange(n))
    best = np.full(n, ESCAPE, np.uint8)
    widest, span = width.copy(), 1
    for s in reversed(USED):  # from one id a word to sixty
        while span < COUNTS[s]:
            step = min(span, COUNTS[s] - span)
            ahead = np.zeros(n, np.uint8)
            ahead[: n - step] = widest[step:]
            widest, span = np.maximum(widest, ahead), span + step
        best[(widest <= WIDTHS[s]) & (left >= COUNTS[s])] = s
    return best


def pack(values: np.ndarray) -> Packed:
    """Code unsigned integers; all blocks advance together, a word at a time."""
    values = np.asarray(values).astype(np.uint64)
    n = len(values)
    if not n:
        return Packed(np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint64))
    selector = _selectors(bit_widths(values))
    firsts = np.arange(0, n, BLOCK)
    ends = np.minimum(firsts + BLOCK, n)
    begins = np.zeros(n, bool)
    at = firsts
    while len(at):
        begins[at] = True
        at = at + COUNTS[selector[at]]
        going = at < ends
        at, ends = at[going], ends[going]
    starts = np.flatnonzero(begins)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in USED:
        which = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s] if len(which) else 0):
            words[which] |= values[starts[which] + k] << np.uint64(k * WIDTHS[s])
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return Packed(words, np.searchsorted(starts, firsts).astype(np.uint32), values[starts[escaped]])


def unpack(words: np.ndarray, literals: np.ndarray) -> np.ndarray:
    """Decode words from the start of any block on, all words of a selector at once."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    starts = ends - COUNTS[selector]
    values = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for s in USED:
        which = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s] if len(which) else 0):
            values[starts[which] + k] = (words[which] >> np.uint64(k * WIDTHS[s])) & mask
    escaped = np.flatnonzero(selector == ESCAPE)
    values[starts[escaped]] = literals[(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return values
