"""Packing documents into training windows by Karmarkar-Karp differencing.

Each task packs the documents that it reads, so nothing is shuffled. It gathers
token ids for some hundred windows, cuts off pieces that fill a window alone,
cuts the rest into smaller pieces and spreads these over the remaining windows:
partial partitions are merged in order of their imbalance, the fullest window of
one with the emptiest of the other. If a window then exceeds its capacity, the
pieces are spread over one window more.

Null and empty texts hold only the end id. Repeated document ids are packed as
separate documents. An empty table gives no pieces. Extra columns are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from scantrail.llm.common import slices
from scantrail.llm.subwords import encoder

CAPACITY = 2048
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def balanced(sizes: np.ndarray, k: int) -> np.ndarray:
    """Spread sizes over ``k`` windows; the window of each size.

    Multiway differencing: a partial partition is ``k`` window sums in descending
    order, at first one size and zeros. The two with the largest imbalance are
    merged with opposite orders until one is left. The merges are then undone from
    the last to the first to tell each size its window.
    """
    sums = [np.concatenate(([s], np.zeros(k - 1, np.int64))) for s in sizes]
    queue = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(queue)
    merges = []
    while len(queue) > 1:
        (_, a), (_, b) = heapq.heappop(queue), heapq.heappop(queue)
        joined = sums[a] + sums[b][::-1]
        order = np.argsort(-joined, kind="stable")
        sums[a] = sums[b] = None
        merges.append((a, b, order))
        sums.append(joined[order])
        heapq.heappush(queue, (int(sums[-1][-1] - sums[-1][0]), len(sums) - 1))
    windows = [None] * len(sums)
    if sums:
        windows[-1] = np.arange(k)
    for at in range(len(merges) - 1, -1, -1):
        a, b, order = merges[at]
        here = np.empty(k, np.int64)
        here[order] = windows[len(sizes) + at]
        windows[a], windows[b], windows[len(sizes) + at] = here, here[::-1], None
    return np.array([w[0] for w in windows[: len(sizes)]], np.int64)


def spread(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Near-equal windows of at most ``capacity``: one window more until all fit."""
    k = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        windows = balanced(sizes, k)
        if np.bincount(windows, sizes, k).max(initial=0) <= capacity:
            return windows, k
        k += 1


def pack_windows(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    capacity: int = CAPACITY,
    windows: int = 128,
    piece: int = 512,
    slack: int = 10,
) -> DataFrame:
    """Pack ``doc_id`` and ``text`` into windows of at most ``capacity`` ids.

    Returns one row for each piece of a document: ``start`` and ``length`` in the
    document's ids, the window (``sequence_id``), its ``offset`` there, and the ids.
    ``windows`` is how many windows are balanced together, ``piece`` the size to
    which remainders are cut, and ``slack`` the ids left free in a window on
    average, so that near-equal windows stay within the capacity.
    """
    room = windows * (capacity - slack)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, sequence = encoder(tokenizer), TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # (doc_id, start, ids, tokens of the document), without whole windows
        held = 0
        whole: list[tuple] = []
        for batch in batches:
            for rows in slices(batch, "text", 1_000_000):
                encoded = coder.encode(rows.column("text").to_pylist())
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoded):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    full = len(ids) // capacity * capacity
                    whole += [(doc_id, s, ids[s : s + capacity], len(ids)) for s in range(0, full, capacity)]
                    start = full
                    while start < len(ids):
                        end = min(len(ids), start + room - held)
                        waiting.append((doc_id, start, ids[start:end], len(ids)))
                        held, start = held + end - start, end
                        if held == room:
                            out, sequence = _placed(waiting, capacity, piece, sequence)
                            yield out
                            waiting, held = [], 0
                if whole:
                    yield _rows(whole, np.arange(len(whole)) + sequence, np.zeros(len(whole), np.int64))
                    whole, sequence = [], sequence + len(whole)
        if waiting:
            yield _placed(waiting, capacity, piece, sequence)[0]

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def _placed(waiting: list[tuple], capacity: int, piece: int, sequence: int) -> tuple[pa.RecordBatch, int]:
    """Cut the waiting remainders evenly, spread them and lay them out without gaps."""
    cut = []
    for doc_id, start, ids, total in waiting:
        parts = -(-len(ids) // piece)
        bounds = np.arange(parts + 1) * len(ids) // parts
        cut += [(doc_id, start + int(a), ids[a:b], total) for a, b in zip(bounds, bounds[1:])]
    sizes = np.array([len(c[2]) for c in cut], np.int64)
    window, k = spread(sizes, capacity)
    order = np.argsort(window, kind="stable")
    ends = np.cumsum(sizes[order])
    begins = ends - sizes[order]
    first = np.searchsorted(window[order], window[order])
    return _rows([cut[i] for i in order], window[order] + sequence, begins - begins[first]), sequence + k


def _rows(cut: list[tuple], sequences: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    ids = [c[2].tobytes() for c in cut]
    columns = {
        "doc_id": [c[0] for c in cut],
        "start": [c[1] for c in cut],
        "length": [len(c[2]) for c in cut],
        "ids_crc32": [zlib.crc32(b) for b in ids],
        "doc_tokens": [c[3] for c in cut],
        "sequence_id": sequences,
        "offset": offsets,
    }
    arrays = [pa.array(v, pa.int64()) for v in columns.values()]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(ids, pa.binary())], names=[*columns, "ids"])
