"""Passages that repeat across documents, found by a distributed merge sort of suffixes.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Strings are judged on the input, in UTF-8 bytes, and never
cross documents.

1. Anchors: of the runs of ``GRAM`` bytes in each such string, the one with the
   smallest hash is its anchor. Equal strings have equal anchors, so only suffixes
   that start at anchors need sorting, and only at anchors that several texts hold.
2. Runs: each task step sorts its suffixes (with the bytes before the anchor as the
   last part of the key), front-codes them (each one without the prefix that it shares
   with the one before), cuts them at common bounds and exchanges the pieces. A suffix
   that several documents of a step hold is sent once, for the smallest of them.
3. Merge: a loser tree merges the runs of a range. It knows how long a prefix each
   candidate shares with the last string out, so it never compares a known prefix again.
4. Suffixes with the same anchor stand together then. If all agree in all their bytes,
   one answer serves all strings around the anchor; else each string is looked up.

Null and empty texts, and those under ``LENGTH`` bytes, lose nothing. Rows that repeat
a document id count as one document for each other, so they lose nothing to each other;
where their texts differ, each is cut at its own repeats.
An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scantrail.llm.common import slices, text_bytes
from scantrail.llm.shared_features import PACKED, by_document, homeward, shared_features
from scantrail.llm.wordhash import hash_runs, mixed

LENGTH = 50
GRAM = 24
#: Runs in a string, and bytes before an anchor that a string around it can reach.
BEFORE = LENGTH - GRAM
WIDTH = LENGTH + BEFORE
#: Stands for bytes beyond a text's ends; UTF-8 never holds it.
OUTSIDE = 0xFF
#: Documents from which the bounds of the merge ranges are taken.
SAMPLE = 300
NONE = np.iinfo(np.int64).max
RUNS = "part int, piece binary"


def text_key() -> Column:
    """Tells texts apart that stand under one ``doc_id``."""
    return F.xxhash64("doc_id", "text")


def compressed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``text`` for a shuffle, which takes up less than half
    the space so."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor()
        for batch in batches:
            texts = [codec.compress((t.as_py() or "").encode()) for t in batch.column("text")]
            ids = batch.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, batch.column("text_key"), pa.array(texts, pa.binary())], names=["doc_id", "text_key", "text"]
            )

    keyed = docs.select("doc_id", text_key().alias("text_key"), "text")
    return keyed.mapInArrow(packed, "doc_id long, text_key long, text binary")


def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of compressed documents with their plain texts, some at a time."""
    codec = zstandard.ZstdDecompressor()
    at = lambda batch: batch.schema.get_field_index("text")
    for batch in batches:
        for part in slices(batch, "text", 1_000_000):
            texts = pa.array([codec.decompress(t.as_py()) for t in part.column("text")], pa.large_binary())
            yield part.set_column(at(part), "text", texts)


def _sliding(values: np.ndarray, n: int, best) -> np.ndarray:
    """The best of each ``n`` values in a row."""
    span = 1
    while span < n:
        step = min(span, n - span)
        values, span = best(values[:-step], values[step:]), span + step
    return values


def anchors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place (in the texts end to end) of each anchor."""
    data, bounds = text_bytes(column)
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = hash_runs(data, GRAM) | np.uint64(1)
    least = _sliding(hashes, BEFORE + 1, np.minimum)
    # Strings that cross the end of a text are none.
    crossing = np.zeros(len(data) + 1, np.int32)
    np.add.at(crossing, np.maximum(bounds[1:-1] - LENGTH + 1, 0), 1)
    np.add.at(crossing, bounds[1:-1], -1)
    least[np.cumsum(crossing)[: len(least)] > 0] = 0
    padded = np.concatenate((np.zeros(BEFORE, np.uint64), least, np.zeros(BEFORE, np.uint64)))
    at = np.flatnonzero(_sliding(padded, BEFORE + 1, np.maximum) == hashes)
    return hashes[at], np.searchsorted(bounds, at, side="right") - 1, at


def short(hashes: np.ndarray) -> np.ndarray:
    """48 bits of anchor hashes, by which texts find out what they may share. Where these
    agree by chance, a suffix is sorted in vain. The lowest bit is always set and the
    highest ones are mostly zero, so they are left out."""
    return (hashes >> np.uint64(1)) & np.uint64((1 << 48) - 1)


def anchor_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's short anchor hashes, once each."""
    hashes, rows, _ = anchors(column)
    hashes = short(hashes)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(hashes)]
    return hashes[new], rows[new]


def _contexts(data: np.ndarray, bounds: np.ndarray, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each anchor, the ``LENGTH`` bytes from it on and then those before it."""
    places = at[:, None] + np.r_[0:LENGTH, -BEFORE:0]
    inside = (places >= bounds[rows][:, None]) & (places < bounds[rows + 1][:, None])
    return np.where(inside, data[np.where(inside, places, 0)], np.uint8(OUTSIDE))


def _heads(texts: np.ndarray) -> np.ndarray:
    """The first eight bytes as a number in the order of the strings."""
    return np.ascontiguousarray(texts[:, :8]).view(">u8")[:, 0].astype(np.uint64)


def _span(at: np.ndarray, first, last) -> np.ndarray:
    """Start and end of the strings from ``first`` to ``last`` around an anchor, in one
    number. Neighbouring strings overlap, so they cover all between."""
    return ((at - BEFORE + first) << 32) | (at - BEFORE + last + LENGTH)


def _reach(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last string around each anchor that lies inside its text."""
    out = texts == OUTSIDE
    return out[:, LENGTH:].sum(1), BEFORE - out[:, :LENGTH].sum(1)


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of strings of one length, each given as the length of the
    prefix shared with the run's string before and the rest.

    Yields the same for the merged order, with the number of the run, by a loser tree.
    ``known[r]`` is what run r's next string shares with the last one out: of two
    strings the one that shares more comes first, and only equal ones are compared,
    beyond that prefix.
    """
    size = 1
    while size < len(runs):
        size *= 2
    texts: list[bytes] = [b""] * size
    known = [-1] * size

    def advance(r: int) -> None:
        shared, rest = next(runs[r], (-1, b""))
        texts[r], known[r] = texts[r][: max(shared, 0)] + rest, shared

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        start = known[a]
        if start < 0:
            return a, b
        x, y = int.from_bytes(texts[a][start:]), int.from_bytes(texts[b][start:])
        if x > y:
            a, b = b, a
        known[b] = len(texts[a]) - ((x ^ y).bit_length() + 7) // 8
        return a, b

    for r in range(len(runs)):
        advance(r)
    losers = [0] * size
    winners = [*([0] * size), *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while known[best] >= 0:
        yield known[best], best, texts[best]
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _decoded(shared: bytes, rest: bytes) -> Iterator[tuple[int, bytes]]:
    start = 0
    for n in shared:
        yield n, rest[start : start + WIDTH - n]
        start += WIDTH - n


def earliest(texts: np.ndarray, shared: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last string around each anchor that an earlier document holds
    (last < first if none), for sorted contexts of which each shares a prefix of
    ``shared`` bytes with the one before."""
    first, last = _reach(texts)
    n = len(docs)
    new = shared < WIDTH
    distinct = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    oldest = np.minimum.reduceat(docs, starts)
    group = np.cumsum(shared[starts] < GRAM) - 1
    alone = np.bincount(group)[group] == 1
    found = np.where(docs > oldest[distinct], first, WIDTH), np.where(docs > oldest[distinct], last, -1)
    # Anchors whose surroundings differ: look up each string around them.
    many = np.flatnonzero(~alone)
    if len(many):
        rows = texts[starts[many]]
        line = np.concatenate((rows[:, LENGTH:], rows[:, :LENGTH]), axis=1).T.astype(np.uint64) + np.uint64(1)
        base = np.uint64(0x9E3779B97F4A7C15)
        value = np.zeros(len(many), np.uint64)
        for k in range(LENGTH):
            value = value * base + line[k]
        top = np.uint64(pow(int(base), LENGTH, 1 << 64))
        answers = np.full((BEFORE + 1, len(many)), NONE)
        for i in range(BEFORE + 1):
            usable = np.flatnonzero((first[starts[many]] <= i) & (i <= last[starts[many]]))
            order = usable[np.argsort(value[usable], kind="stable")]
            if len(order):
                cuts = np.flatnonzero(np.append(True, value[order][1:] != value[order][:-1]))
                oldest_here = np.minimum.reduceat(oldest[many][order], cuts)
                answers[i, order] = np.repeat(oldest_here, np.diff(np.append(cuts, len(order))))
            if i < BEFORE:
                value = value * base + line[i + LENGTH] - line[i] * top
        place = np.full(len(starts), -1)
        place[many] = np.arange(len(many))
        asked = np.flatnonzero(place[distinct] >= 0)
        covered = answers[:, place[distinct[asked]]] < docs[asked]
        some = covered.any(0)
        found[0][asked] = np.where(some, covered.argmax(0), WIDTH)
        found[1][asked] = np.where(some, BEFORE - covered[::-1].argmax(0), -1)
    assert len(found[0]) == n
    return found


def _merge_range(pieces: pa.Table, parts: int) -> pa.Table:
    """Merge the runs of one range and tell which spans of which texts go. Each span
    follows its document's id, in case texts of two documents have the same key."""
    rows = [_unpacked(p.as_py()) for p in pieces.column("piece")]
    spans = [(keys, docs, packed) for docs, keys, packed, _, shared, _ in rows if shared is None]
    runs = [r for r in rows if r[4] is not None]
    if runs:
        order, shared, texts = [], bytearray(), bytearray()
        nexts = np.cumsum([0] + [len(r[4]) for r in runs]).tolist()
        for n, run, text in merged([_decoded(r[4], r[5]) for r in runs]):
            order.append(nexts[run])
            nexts[run] += 1
            shared.append(n)
            texts += text
        order = np.array(order)
        texts = np.frombuffer(bytes(texts), np.uint8).reshape(-1, WIDTH)
        # Each entry stands for one document of its run, at one place or more.
        docs, keys, places, counts = (np.concatenate([r[i] for r in runs]) for i in range(4))
        docs = docs[order]
        first, last = earliest(texts, np.frombuffer(bytes(shared), np.uint8), docs)
        gone = np.flatnonzero(last >= first)
        begins = (np.cumsum(counts) - counts)[order][gone]
        n = counts[order][gone]
        which = np.repeat(np.arange(len(gone)), n)
        own = np.repeat(begins - (np.cumsum(n) - n), n) + np.arange(n.sum())
        packed = _span(places[own], first[gone][which], last[gone][which])
        spans.append((keys[own], docs[gone][which], packed))
    keys, docs, packed = (np.concatenate([s[i] for s in spans]) for i in range(3))
    return homeward(np.repeat(keys, 2), np.column_stack((docs, packed)).ravel(), parts)


def repeated_spans(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``text_key`` and ``spans``: in turns a document's id and start << 32 | end of bytes
    that repeat an earlier document, in no order and with overlaps. Texts without any have
    no row. ``texts`` are the compressed documents."""
    docs = docs.select("doc_id", "text")
    keyed = docs.select(text_key().alias("doc_id"), "text")
    shared = shared_features(keyed, anchor_features, 2_000_000).toDF("text_key", "hashes")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            _, rows, at = anchors(batch.column("text"))
            some = _heads(_contexts(data, bounds, rows[::16], at[::16]))
            yield pa.RecordBatch.from_arrays([pa.array((some >> np.uint64(1)).astype(np.int64))], names=["head"])

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).distinct()
    sample = docs.join(F.broadcast(chosen), "doc_id", "left_semi").mapInArrow(heads, "head long").toArrow()
    ordered = np.sort(sample.column("head").to_numpy()).astype(np.uint64) << np.uint64(1)
    bounds_of_parts = ordered[np.arange(1, parts) * len(ordered) // parts] if len(ordered) else ordered

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in restored(batches):
            for part in slices(batch, "text", 2_000_000):
                yield from sorted_run(part)

    def sorted_run(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The shared suffixes of some texts, sorted, front-coded and cut."""
        data, bounds = text_bytes(part.column("text"))
        hashes, rows, at = anchors(part.column("text"))
        lists = part.column("hashes")
        own = np.repeat(np.arange(len(part)), pa.compute.list_value_length(lists).fill_null(0).to_numpy()).astype(np.uint64)
        salt = np.uint64(0xD6E8FEB86659FD93)
        wanted = mixed(lists.flatten().to_numpy().view(np.uint64) + own * salt)
        kept = np.isin(mixed(short(hashes) + rows.astype(np.uint64) * salt), wanted)
        rows, at = rows[kept], at[kept]
        if not len(at):
            return
        texts = _contexts(data, bounds, rows, at)
        docs, keys = (part.column(c).to_numpy()[rows] for c in ("doc_id", "text_key"))
        places = at - bounds[rows]
        order = np.lexsort((docs, np.ascontiguousarray(texts).view(f"S{WIDTH}")[:, 0]))
        texts, docs, keys, places = texts[order], docs[order], keys[order], places[order]
        differs = texts[1:] != texts[:-1]
        new = np.append(True, differs.any(1))
        starts = np.flatnonzero(new)
        oldest = docs[starts][np.cumsum(new) - 1]
        later = docs > oldest
        if later.any():
            first, last = _reach(texts[later])
            ids, packed = docs[later], _span(places[later], first, last)
            yield _piece(int(ids[0] % parts), ids, keys[later], packed, None, None, None)
        counts = np.add.reduceat(~later, starts)
        keys, places = keys[~later], places[~later]
        common = np.append(0, differs[starts[1:] - 1].argmax(1)).astype(np.uint8)
        texts, docs = texts[starts], docs[starts]
        range_of = np.searchsorted(bounds_of_parts, _heads(texts), side="right")
        cuts = np.flatnonzero(np.append(True, range_of[1:] != range_of[:-1]))
        common[cuts] = 0
        ends = np.append(0, np.cumsum(counts))
        for a, b in zip(cuts, np.append(cuts[1:], len(docs))):
            rest = texts[a:b][np.arange(WIDTH) >= common[a:b, None]]
            held = slice(ends[a], ends[b])
            yield _piece(
                int(range_of[a]), docs[a:b], keys[held], places[held], counts[a:b], common[a:b].tobytes(), rest.tobytes()
            )

    pieces = texts.join(shared, "text_key", "left").mapInArrow(runs, RUNS)
    merges = pieces.groupBy("part").applyInArrow(lambda t: _merge_range(t, parts), PACKED)
    return by_document(merges).toDF("text_key", "spans")


def _piece(part: int, docs, keys, places, counts, shared: bytes | None, rest: bytes | None) -> pa.RecordBatch:
    """A piece of a run as one compressed value; without strings, spans already known.
    Each text's key stands in it once, and its entries bear the key's number."""
    once, numbers = np.unique(keys, return_inverse=True)
    numbers = numbers.astype(np.int32)
    piece = zstandard.compress(pickle.dumps((docs, (once, numbers), places, counts, shared, rest)), 6)
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([piece], pa.binary())], names=["part", "piece"])


def _unpacked(piece: bytes) -> tuple:
    docs, (once, numbers), *others = pickle.loads(zstandard.decompress(piece))
    return docs, once[numbers], *others


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of ``doc_id`` and ``text``.

    Returns ``doc_id``, ``text_key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` of the bytes that are left, and ``kept``, these as text: a character
    of which only a part was cut goes with it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in restored(batches):
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                out = []
                for doc_id, key, spans, start, end in zip(
                    *(part.column(c).to_pylist() for c in ("doc_id", "text_key")), part.column("spans"), bounds, bounds[1:]
                ):
                    text, depth = data[start:end], np.zeros(end - start + 1, np.int64)
                    if spans.is_valid:
                        owners, packed = spans.values.to_numpy().reshape(-1, 2).T
                        packed = packed[owners == doc_id]
                        np.add.at(depth, packed >> 32, 1)
                        np.add.at(depth, packed & 0xFFFFFFFF, -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    kept = text[~gone].tobytes()
                    edges = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                    out.append((doc_id, key, len(text), len(text) - len(kept), edges, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
                names = ["doc_id", "text_key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                types = [pa.int64()] * 5 + [pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    # Both joins take the texts by their keys, so Spark shuffles them once for both.
    texts = compressed(docs)
    return (
        texts.join(repeated_spans(docs, texts), "text_key", "left")
        .mapInArrow(
            cut,
            "doc_id long, text_key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string",
        )
    )
