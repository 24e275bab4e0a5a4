"""Groups of documents with similar sets of word shingles, found exactly.

A document's set holds the hashes of its runs of five words. Two documents are linked
if their sets have a Jaccard similarity of at least ``LEAST`` percent; a group is
what links connect.

1. Documents with equal sets are one class, judged by its smallest id.
2. In any fixed order of shingles, two linked sets share their first common shingles
   within a prefix of each. In order of hashes, a set of which too few prefix
   shingles occur in other documents has no link. This leaves few unlinked ones.
3. What is left is ordered from rare to frequent shingles and indexed: by single
   shingles where these are rare; by combinations of two, from a prefix longer by one,
   where they are frequent, since a single frequent one says little. In long sets,
   whose combinations would be too many, frequent shingles are indexed alone.
4. Documents that index entries connect are compared in full. A large such cluster is
   cut in tiles, and each pair of tiles is compared by one task, which returns one
   row for each document and not one for each link.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A
text of one to four words has one shingle, all of it. Null and empty texts have none
and are linked with nothing. Rows with equal texts are linked. An empty table gives an
empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scantrail.llm.common import slices, stored
from scantrail.llm.components import components
from scantrail.llm.shared_features import list_array, shared_features
from scantrail.llm.wordhash import BASE, byte_class, grams, mixed, words_of

SHINGLE = 5
#: Least similarity in percent.
LEAST = 75
WORD = ~byte_class(bytes([0x20, *range(0x09, 0x0E)]))
#: A shingle in more documents than this is frequent.
RARE = 32
#: Sets up to this size are indexed by combinations of frequent shingles.
SMALL = 60
#: Documents and shingles in a tile.
TILE_DOCS, TILE_SHINGLES = 1000, 1_000_000


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order of text and hash, and their texts."""
    words = words_of(column, WORD)
    values, at = grams(words, SHINGLE)
    rows = words.rows[at]
    counts = np.diff(words.firsts)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        value = np.full(len(short), n, np.uint64)
        for i in range(n):
            value = value * np.uint64(BASE) + words.hashes[words.firsts[short] + i]
        values, rows = np.append(values, mixed(value)), np.append(rows, short)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.append(True, (values[1:] != values[:-1]) | (rows[1:] != rows[:-1]))[: len(values)]
    return values[new], rows[new]


def spare(n):
    """How many shingles of a set of ``n`` a linked one may lack."""
    return n - (LEAST * n + 99) // 100


def common(n):
    """How many common shingles the prefix of a set of ``n`` is made to hold."""
    return n // 8 + 1


def prefixes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles with the smallest hashes: enough to hold, for each linked set,
    the first ``common(n)`` common ones."""
    values, rows = shingle_sets(column)
    sizes = np.bincount(rows, minlength=len(column))
    place = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
    kept = place < (spare(sizes) + common(sizes))[rows]
    return values[kept], rows[kept]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size of each document's set and two sums that only equal sets share."""
    for batch in batches:
        for part in slices(batch, "text"):
            values, rows = shingle_sets(part.column("text"))
            ends = np.searchsorted(rows, np.arange(len(part) + 1))
            sums = []
            for salted in (values, mixed(values + np.uint64(1))):
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(salted, dtype=np.uint64)))[ends]
                sums.append(pa.array((total[1:] - total[:-1]).view(np.int64)))
            ids = part.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(ends), pa.int64()), *sums], names=["doc_id", "n_shingles", "sum_a", "sum_b"]
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole set of each document."""
    for batch in batches:
        for part in slices(batch, "text"):
            values, rows = shingle_sets(part.column("text"))
            starts = np.searchsorted(rows, np.arange(len(part)))
            ids = part.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, list_array(values, starts)], names=["doc_id", "shingles"])


def index_entries(n: int, counts: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Entries of one set of ``n``, given its shingles that other sets hold too.

    The set's other shingles come first in the order, so they use up its prefix.
    """
    order = np.lexsort((shingles, counts))
    ordered, frequent = shingles[order], counts[order] > RARE
    used = n - len(ordered)
    prefix = max(0, spare(n) + 1 - used)
    alone = ordered[:prefix] if n > SMALL else ordered[:prefix][~frequent[:prefix]]
    if 3 * n > 4 * SMALL:
        return mixed(alone)
    often = ordered[: max(0, prefix + 1) if spare(n) + 2 > used else 0]
    often = often[frequent[: len(often)]]
    a, b = np.triu_indices(len(often), 1)
    return np.append(mixed(alone), mixed(often[a] * np.uint64(BASE) + often[b]))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, entries = [], []
        for doc_id, n, seen in zip(*(batch.column(c) for c in ("doc_id", "n_shingles", "seen"))):
            pairs = seen.values
            counts, shingles = (pairs.field(i).to_numpy() for i in (0, 1))
            own = np.unique(index_entries(n.as_py(), counts, shingles.view(np.uint64)))
            ids.append(np.full(len(own), doc_id.as_py(), np.int64))
            entries.append(own.view(np.int64))
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ids)), pa.array(np.concatenate(entries))], names=["doc_id", "entry"]
            )


def linked(docs: pa.Table) -> pa.Table:
    """Compare all sets with each other; each document with the smallest one that it
    is connected with here. Ends early once all are connected."""
    ids = docs.column("doc_id").to_numpy()
    lists = docs.column("shingles").combine_chunks()
    sizes = pa.compute.list_value_length(lists).to_numpy()
    ends = np.cumsum(sizes)
    _, shingle = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(shingle, kind="stable")]
    counts = np.bincount(shingle)
    firsts = np.cumsum(counts) - counts
    group = np.arange(len(ids))
    for x in np.argsort(ids):
        own = shingle[ends[x] - sizes[x] : ends[x]]
        n = counts[own]
        places = np.repeat(firsts[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        both = np.bincount(holders[places], minlength=len(ids))
        near = np.unique(group[100 * both >= LEAST * (sizes + sizes[x] - both)])
        if len(near) > 1:
            group[np.isin(group, near)] = near[0]
            if (group == group[0]).all():
                break
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    return pa.table({"a": ids, "b": smallest[group]})


def group_similar(docs: DataFrame) -> DataFrame:
    """Group ``doc_id`` and ``text``: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id that links lead to."""
    docs = docs.select("doc_id", "text")
    summary = stored(
        docs.mapInArrow(_summaries, "doc_id long, n_shingles long, sum_a long, sum_b long"), "summaries"
    )
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = summary.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))

    n = F.col("n_shingles")
    # A linked set may be smaller, and its prefix then holds fewer common shingles.
    needed = F.floor(F.floor((LEAST * n + 99) / 100) / 8) + 1
    met = shared_features(docs, prefixes).select("doc_id", F.size("features").alias("met"))
    left = (
        classes.withColumnRenamed("first_id", "doc_id")
        .join(met, "doc_id")
        .where((F.col("met") >= needed) | (n < 8))
        .select("doc_id")
    )
    left = stored(left, "candidates")
    sets = stored(docs.join(left, "doc_id").mapInArrow(_sets, "doc_id long, shingles array<long>"), "sets")

    each = sets.select("doc_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    seen = each.join(counts, "shingle").groupBy("doc_id", "n_shingles").agg(
        F.collect_list(F.struct("n", "shingle")).alias("seen")
    )
    entries = stored(seen.mapInArrow(_entries, "doc_id long, entry long"), "entries")
    hubs = entries.groupBy("entry").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = entries.join(hubs, "entry").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    clusters = components(near).withColumnRenamed("id", "doc_id")

    tiled = sets.join(clusters, "doc_id")
    tiles = clusters.join(sets, "doc_id").groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / TILE_DOCS, F.sum(F.size("shingles")) / TILE_SHINGLES)).cast("int").alias("tiles")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    pairs = (
        tiled.join(tiles, "component")
        .withColumn("tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int"))
        .withColumn("other", other)
        .select("component", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "doc_id", "shingles")
    )
    links = pairs.groupBy("component", "i", "j").applyInArrow(
        lambda t: linked(t.select(["doc_id", "shingles"])), "a long, b long"
    )
    groups = components(links).select(F.col("id").alias("first_id"), "component")
    return (
        summary.join(classes, same, "left")
        .join(groups, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )
