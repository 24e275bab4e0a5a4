"""Approximate nearest neighbours by adaptive scans of inverted lists.

Vectors are assigned to the nearest of some centroids, which are fitted on a bounded
sample; every vector is indexed. A query looks into the lists whose centroids are
nearest to it. For this, one more coordinate brings all vectors to the length of the
longest, so that the nearest ones are those with the largest inner products. Within a list, vectors are rotated at random and compared in blocks of
columns: after each block, a partial distance so large that the whole one can hardly
beat the query's k-th best ends the comparison (a hypothesis test, since the
rotation makes the partial distance an unbiased estimate). What is left is scored
exactly, in double precision on the vectors as they came.

A long list is split into parts, and many queries into groups, so that the rows that
one task compares are bounded; no row is dropped.

Vectors that are null, zero, hold null or non-finite components or differ in length
from most take no part, as queries or as candidates. Equal vectors are ranked by id.
Rows that repeat both id and vector count as one, as queries and as candidates;
different vectors under one id are separate candidates, none of them for their own
id. An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scantrail.llm.common import stored

#: Rows on which centroids are fitted at most.
SAMPLE = 20_000
#: Columns compared between two tests.
COLUMNS = 16
#: How many standard errors an estimate must lie beyond the bound to end a comparison.
CERTAINTY = 2.1
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of finite, non-zero vectors of the usual length."""
    sound = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0)"
    )
    usual = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (usual.n if usual else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more coordinate that brings each to ``length``."""
    rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))
    return np.column_stack((vectors, rest))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids of a sample by Lloyd's algorithm, started from some of its rows."""
    centroids = np.unique(sample, axis=0)
    chosen = np.random.default_rng(7).permutation(len(centroids))[:lists]
    centroids = centroids[chosen]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centroids.T - (centroids**2).sum(1) / 2, axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def scan(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) whose comparison no test has ended.

    With inner product s, the squared distance is |q|² + |v|² - 2s, so a bound on s
    is one on the distance.
    """
    n = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(11).standard_normal((n, n)))[0]
    q, v = queries @ rotation, vectors @ rotation
    norms = (q**2).sum(1)[:, None] + (v**2).sum(1)
    a, b = q[:, :COLUMNS], v[:, :COLUMNS]
    partial = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    done = min(COLUMNS, n)
    # The k most promising vectors, scored in full, bound the k-th best score from below.
    if k < len(v):
        likely = np.argpartition(partial * (n / done) - norms, k, axis=1)[:, :k]
    else:
        likely = np.tile(np.arange(len(v)), (len(q), 1))
    scores = np.einsum("qkn,qn->qk", v[likely], q)
    least = scores.min(1) if k <= len(v) else np.full(len(q), -np.inf)
    bounds = np.maximum(norms - 2 * least[:, None], 0) * (1 + 1e-9) + 1e-12

    def open_still(partial: np.ndarray, bounds: np.ndarray, done: int) -> np.ndarray:
        margin = (1 + CERTAINTY / sqrt(done)) ** 2 if done < n else 1
        return partial * (n / done) <= bounds * margin

    going = open_still(partial, bounds, done)
    # While many pairs are open, a matrix product over all is cheaper than picking them.
    while done < n and going.mean() > 1 / 32:
        a, b = q[:, done : done + COLUMNS], v[:, done : done + COLUMNS]
        partial += (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
        done = min(done + COLUMNS, n)
        going &= open_still(partial, bounds, done)
    rows, columns = np.nonzero(going)
    partial, bounds = partial[rows, columns], bounds[rows, columns]
    while done < n and len(rows):
        block = slice(done, min(done + COLUMNS, n))
        partial = partial + ((q[rows, block] - v[columns, block]) ** 2).sum(1)
        done = block.stop
        going = open_still(partial, bounds, done)
        rows, columns, partial, bounds = rows[going], columns[going], partial[going], bounds[going]
    return rows, columns


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, probed: float = 0.65, part_rows: int = 4096
) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query.

    ``queries`` are rows of ``vectors``; a query is no candidate of its own.
    There are about as many lists as the square root of the number of vectors, and
    a query looks into the share ``probed`` of them, and into more if these hold fewer
    than ``k`` others. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``.
    """
    vectors, queries = usable(vectors), usable(queries)

    def measured(batches):
        """Number and greatest length of the vectors of each batch."""
        for batch in batches:
            if len(batch):
                longest = np.linalg.norm(matrix(batch.column("embedding")), axis=1).max()
                yield pa.RecordBatch.from_pydict({"size": [len(batch)], "length": [float(longest)]})

    whole = vectors.select("embedding").mapInArrow(measured, "size long, length double")
    size, length = whole.agg(F.coalesce(F.sum("size"), F.lit(0)), F.max("length")).first()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    lists = max(1, round(sqrt(size)))
    centroids = fit_centroids(lengthened(matrix(sample.column(0)), length), lists) if size else np.zeros((1, 1))
    probes = ceil(probed * len(centroids))

    def assigned(batches):
        """The list of each vector."""
        for batch in batches:
            rows = lengthened(matrix(batch.column("embedding")), length)
            nearest = np.argmax(rows @ centroids.T - (centroids**2).sum(1) / 2, axis=1)
            yield batch.append_column("list", pa.array(nearest, pa.int64()))

    def probing(batches):
        """The lists that each query looks into."""
        for batch in batches:
            rows = matrix(batch.column("embedding"))
            # A query's own length doesn't change its order of the vectors.
            rows = rows * (length / np.linalg.norm(rows, axis=1))[:, None]
            nearness = rows @ centroids[:, :-1].T - (centroids**2).sum(1) / 2
            order = np.argsort(-nearness, axis=1, kind="stable")
            short = (np.cumsum(sizes[order], axis=1) < enough).sum(1) + 1
            lists = [row[: max(probes, n)].tolist() for row, n in zip(order, short)]
            lists = pa.array(lists, pa.list_(pa.int64()))
            yield batch.append_column("lists", lists)

    fields = "vec_id long, embedding array<double>"
    index = stored(vectors.mapInArrow(assigned, f"{fields}, list long"), "index")
    counts = index.groupBy("list").count().collect()
    sizes = np.zeros(len(centroids), np.int64)
    sizes[[row["list"] for row in counts]] = [row["count"] for row in counts]
    # Rows with a query's own id are no candidates, so as many more are needed.
    enough = k + (index.groupBy("vec_id").count().agg(F.max("count")).first()[0] or 0)
    parts = index.groupBy("list").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    groups = max(1, ceil(queries.count() / part_rows))
    part = lambda key, n: F.pmod(F.xxhash64(key), n).cast("int")
    # There is one row for each list in parts.
    candidates = (
        index.join(F.broadcast(parts), "list")
        .withColumn("part", part("vec_id", F.col("parts")))
        .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        .select("list", "part", "group", "vec_id", "embedding")
    )
    asked = (
        queries.mapInArrow(probing, f"{fields}, lists array<long>")
        .withColumn("list", F.explode("lists"))
        .join(F.broadcast(parts), "list")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("group", part("vec_id", F.lit(groups)))
        .select("list", "part", "group", F.col("vec_id").alias("query_id"), "embedding")
    )

    def compared(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        """The best ``k`` of one part of a list for each query of one group."""
        found = [pa.table({"query_id": [], "vec_id": [], "score": []}, schema=FOUND_ARROW)]
        if len(vectors) and len(queries):
            v, ids = matrix(vectors.column("embedding")), vectors.column("vec_id").to_numpy()
            if len(np.unique(ids)) < len(ids):
                # Repeated rows lie in the same part, since it follows from list and id.
                first = np.unique(np.column_stack((ids, v.view(np.int64))), axis=0, return_index=True)[1]
                v, ids = v[first], ids[first]
            for start in range(0, len(queries), 256):
                some = queries.slice(start, 256)
                q, asking = matrix(some.column("embedding")), some.column("query_id").to_numpy()
                rows, columns = scan(q, v, k + 1)  # one more: a query finds itself
                other = asking[rows] != ids[columns]
                rows, columns = rows[other], columns[other]
                scores = (q[rows] * v[columns]).sum(1)
                order = np.lexsort((ids[columns], -scores, rows))
                rows, columns, scores = rows[order], columns[order], scores[order]
                best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
                kept = [asking[rows[best]], ids[columns[best]], scores[best]]
                found.append(pa.Table.from_arrays([pa.array(x) for x in kept], schema=FOUND_ARROW))
        return pa.concat_tables(found)

    keys = ("list", "part", "group")
    found = candidates.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compared, FOUND)
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # A repeated query finds the same rows again; they share a rank.
    ranked = found.withColumn("rank", F.dense_rank().over(nearest_first)).where(F.col("rank") <= k)
    ranked = ranked.dropDuplicates(["query_id", "rank"])
    return ranked.select("query_id", "rank", "vec_id", "score")


FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
