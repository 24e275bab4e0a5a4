"""A corpus as token ids in document order, in compact binary segments.

``write_tokens`` sorts documents by id across the cluster and writes segments of
about a million ids. A segment is one row of a Parquet table, which gives task
commits, checksums and any file system; its ids are Simple-8b words with the
offset of each block, so that a reader decodes any part of it by array
operations. ``read_tokens`` gives each document's ids back.

Null and empty texts hold only the end id. Repeated document ids stay separate
documents, next to each other. An empty table gives an empty archive. Extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scantrail.llm.common import slices
from scantrail.llm.subwords import encoder
from scantrail.llm.wordpacking import pack, unpack

SEGMENT = (
    "part int, part_start long, n_ids long, doc_ids array<long>, n_tokens array<long>, "
    "block_starts binary, words binary, literals binary"
)
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, segment_bytes: int = 4_000_000) -> None:
    """Encode ``doc_id`` and ``text`` and write segments in ascending order of
    ``doc_id``, each document followed by ``end_id``.

    Texts are range-partitioned before they are encoded, so that sampling the
    ranges doesn't encode anything.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written, coder = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        for batch in batches:
            for rows in slices(batch, "text", segment_bytes):
                ids = [np.append(a, np.uint32(end_id)) for a in coder.encode(rows.column("text").to_pylist())]
                lengths = [len(a) for a in ids]
                packed = pack(np.concatenate(ids))
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "part": part,
                            "part_start": written,
                            "n_ids": sum(lengths),
                            "doc_ids": rows.column("doc_id").to_pylist(),
                            "n_tokens": lengths,
                            "block_starts": packed.block_starts.astype("<u4").tobytes(),
                            "words": packed.words.astype("<u8").tobytes(),
                            "literals": packed.literals.astype("<u8").tobytes(),
                        }
                    ],
                    schema=SEGMENT_ARROW,
                )
                written += sum(lengths)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


SEGMENT_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("part_start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("block_starts", pa.binary()),
        ("words", pa.binary()),
        ("literals", pa.binary()),
    ]
)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: its ids as little-endian unsigned 32-bit
    integers, and how many ids all documents before it hold."""
    table = spark.read.schema(SEGMENT).parquet(path)
    # One row for each file that was written, so the running total is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    bases = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["literals"], "<u8")).astype("<u4")
                lengths = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(ends - lengths + row["base"] + row["part_start"], pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    columns = ("doc_ids", "n_tokens", "words", "literals", "part_start", "base")
    return table.join(bases, "part").select(*columns).mapInArrow(documents, TOKENS)
