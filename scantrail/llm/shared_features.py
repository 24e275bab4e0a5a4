"""Which features of a text occur in other texts too.

Features are 64-bit hashes. They travel in packed rows, one for each task step and
bucket, which costs a fraction of a row for each feature. A feature that several
texts of one step share is known to be shared at once: it goes back to these texts
and is sent on for the others only once. So a feature that a third of all texts hold
reaches its bucket once for each step, not once for each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from scantrail.llm.common import slices

#: Stands for the texts of a step that know already that a feature is shared.
INFORMED = -(1 << 63)
PACKED = "bucket int, known boolean, features binary, docs binary, counts binary"


PACKED_ARROW = pa.schema(
    [
        ("bucket", pa.int32()),
        ("known", pa.bool_()),
        ("features", pa.binary()),
        ("docs", pa.binary()),
        ("counts", pa.binary()),
    ]
)


COMPRESSOR = zstandard.ZstdCompressor(level=1)


def squeezed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed by place: all lowest bytes, then all second ones and so
    on. Bytes that are zero in every number take no space so."""
    return COMPRESSOR.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes())


def unsqueezed(data: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(places.T).view(np.int64)[:, 0]


def unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of packed rows end to end, the document of each, and whether it is known."""
    features, docs, counts = (
        [unsqueezed(row.as_py()) for row in rows.column(name)] for name in ("features", "docs", "counts")
    )
    known = np.repeat(rows.column("known").to_numpy(), [len(some) for some in features])
    return np.concatenate(features), np.repeat(np.concatenate(docs), np.concatenate(counts)), known


def list_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Lists of longs that begin at ``starts``, one after the other."""
    offsets = np.append(starts, len(values)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def homeward(docs: np.ndarray, features: np.ndarray, buckets: int) -> pa.Table:
    """Packed rows that take features to where each document's are gathered."""
    rows = list(_packed(docs % buckets, True, features, docs, buckets))
    return pa.Table.from_batches(rows, PACKED_ARROW)


def by_document(packed: DataFrame) -> DataFrame:
    """``doc_id`` and all its ``features``, from rows that ``homeward`` packed."""

    def gathered(rows: pa.Table) -> pa.Table:
        features, docs, _ = unpacked(rows)
        order = np.argsort(docs, kind="stable")
        ids, starts = np.unique(docs[order], return_index=True)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "features": list_array(features[order], starts)})

    return packed.groupBy("bucket").applyInArrow(gathered, "doc_id long, features array<long>")


def shared_features(
    docs: DataFrame, features_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], step_bytes: int = 8_000_000
) -> DataFrame:
    """The features of ``doc_id`` and ``text`` that other rows hold too.

    ``features_of`` gives the features of a column of texts and the row of each; a
    row names a feature once. Returns ``doc_id`` and ``features``; documents without
    any have no row.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", step_bytes):
                features, row = features_of(rows.column("text"))
                ids = rows.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)[row]
                order = np.argsort(features, kind="stable")
                features, ids = features[order], ids[order]
                first = np.append(True, features[1:] != features[:-1])[: len(features)]
                single = first & np.append(first[1:], True)[: len(features)]
                # Shared within this step: back to their texts by way of any bucket.
                back = ~single
                if back.any():
                    home = (ids[back] % buckets).astype(np.int64)
                    yield from _packed(home, True, features[back], ids[back], buckets)
                ids = np.where(single, ids, INFORMED)[first]
                features = features[first]
                yield from _packed((features % np.uint64(buckets)).astype(np.int64), False, features, ids, buckets)

    def matched(sent: pa.Table) -> pa.Table:
        features, docs, known = unpacked(sent)
        features = features.view(np.uint64)
        order = np.flatnonzero(~known)
        order = order[np.argsort(features[order], kind="stable")]
        own = features[order]
        same = own[1:] == own[:-1]
        shared = np.append(False, same)[: len(own)] | np.append(same, False)[: len(own)]
        found = np.concatenate((order[shared & (docs[order] != INFORMED)], np.flatnonzero(known)))
        return homeward(docs[found], features[found], buckets)

    packed = docs.select("doc_id", "text").mapInArrow(sent, PACKED)
    return by_document(packed.groupBy("bucket").applyInArrow(matched, PACKED))


def _packed(
    bucket: np.ndarray, known: bool, features: np.ndarray, ids: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """One row for each bucket; each document stands in it once, with its number of features."""
    if len(bucket):
        order = np.lexsort((ids, bucket))
        bucket, features, ids = bucket[order], features[order], ids[order]
        present, starts = np.unique(bucket, return_index=True)
        new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (bucket[1:] != bucket[:-1])))
        counts = np.diff(np.append(new, len(ids)))
        cut = lambda values, at: pa.array([squeezed(part) for part in np.split(values, at[1:])], pa.binary())
        firsts = np.searchsorted(new, starts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(present, pa.int32()),
                pa.array(np.full(len(present), known)),
                cut(features, starts),
                cut(ids[new], firsts),
                cut(counts, firsts),
            ],
            names=["bucket", "known", "features", "docs", "counts"],
        )
