"""Find stretches of text that repeat a phrase over and over, and collapse them.

A run is a stretch of consecutive words with smallest period ``q`` that is at least four
periods and six words long, and that no neighbouring word extends. Collapsing keeps its
first period.

Periods are taken by octaves, from ``h`` to ``2 h - 1``. For each octave a text is cut
into tiles, which overlap so far that every run shows in each tile that it crosses. A tile
is solved alone: at boundaries ``2 h`` words apart, Z-functions of the words after and
before a boundary give, for each period, how far the text repeats to both sides. These
fragments are shuffled by document and period and stitched together. So a very long text
is spread over many tasks, and no step compares all places of a text with each other.

Tiles are laid only where runs of four words recur within the octave's longest period, as
they do all through a run but for its first period. Most texts have no such place.

Null and empty texts have no words and no runs. Repeated rows are solved alike; texts
that share a document id are told apart. An empty table gives an empty result. Extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scantrail.llm.common import slices

#: Fewest periods and fewest words of a run.
PERIODS, WORDS = 4, 6
#: Length of the runs of words whose recurrence shows where to lay tiles.
GRAM = 4
#: Words that a tile answers for, at least; margins come on top.
TILE = 4096

KEYS = ("doc_id", "text_key")
TILES = "doc_id long, text_key long, octave int, start long, first long, last long, words binary"
FRAGMENTS = "doc_id long, text_key long, period long, start long, end long"
RUNS = "array<struct<start:long,period:long,length:long>>"
COLLAPSED = f"doc_id long, n_words long, runs {RUNS}, collapsed string"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """The words of a text as numbers, equal for equal words."""
    known = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(known.__getitem__, words), np.int32, len(words))


def recurrence(words: np.ndarray) -> np.ndarray:
    """How many words back each run of ``GRAM`` words last began, by its hash; a very
    large number for new ones."""
    n = len(words) - GRAM + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(GRAM):
        mixed = (mixed ^ words[i : i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    back = np.full(n, np.iinfo(np.int64).max)
    again = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]]) + 1
    back[order[again]] = order[again] - order[again - 1]
    return back


def stretches(back: np.ndarray, h: int, n: int) -> list[tuple[int, int]]:
    """Parts of a text of ``n`` words that hold all its runs with periods from ``h`` to
    ``2 h - 1``. Parts that meet are joined."""
    near = np.concatenate(([0], (back < 2 * h).view(np.int8), [0]))
    edges = np.flatnonzero(np.diff(near))
    firsts, ends = edges[::2], edges[1::2]
    long = ends - firsts >= max(PERIODS * h, WORDS) - h - GRAM + 1
    parts: list[tuple[int, int]] = []
    for first, end in zip((firsts[long] - 2 * h).clip(0).tolist(), (ends[long] + GRAM - 1).clip(None, n).tolist()):
        if parts and first <= parts[-1][1]:
            parts[-1] = (parts[-1][0], end)
        else:
            parts.append((first, end))
    return parts


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(octave, place of the first word, first and last boundary, words) of each tile."""
    n = len(words)
    if n < WORDS:
        return
    back = recurrence(words)
    if back.min() > n // PERIODS:
        return
    octave = 0
    while PERIODS << octave <= n:
        h = 1 << octave
        size = max(TILE, 2 * h)
        for first, end in stretches(back, h, n):
            for boundary in range(first, end, size):
                last = min(boundary + size, end)
                start, stop = max(first, boundary - 2 * h), min(end, last + 4 * h)
                yield octave, start, boundary, last, words[start:stop].tobytes()
        octave += 1


def z_function(s: list[int]) -> list[int]:
    """For each place of ``s``, how long what begins there agrees with the beginning."""
    n = len(s)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def prime_divisors(n: int) -> list[int]:
    found, d = [], 2
    while d * d <= n:
        if n % d == 0:
            found.append(d)
            while n % d == 0:
                n //= d
        d += 1
    return found + [n] if n > 1 else found


def fragments(words: list[int], octave: int, first: int, last: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of places in a tile that equal the word a period later.

    Seen from the boundaries from ``first`` to before ``last``, with the octave's periods.
    A stretch that also repeats with a smaller period is left to that one.
    """
    h = 1 << octave
    for at in range(first, last, 2 * h):
        after = words[at : at + 4 * h]
        before = words[max(0, at - 2 * h) : at][::-1]
        reach = min(2 * h, len(after))
        forward = z_function(after)
        backward = z_function([*before, -1, *after[:reach][::-1], *before])
        middle = len(before) + 1 + reach
        for period in range(h, min(2 * h, len(after))):
            left, right = backward[middle - period], forward[period]
            if left + right < 2 * h:
                continue
            shorter = (period // d for d in prime_divisors(period))
            if not any(backward[middle - p] >= left and forward[p] >= right + period - p for p in shorter):
                yield period, at - left, at + right


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc, key, octave, start, first, last, words in zip(*(c.to_pylist() for c in batch.columns)):
            numbers = np.frombuffer(words, np.int32).tolist()
            for period, a, b in fragments(numbers, octave, first - start, last - start):
                found.append((doc, key, period, start + a, start + b))
        yield _rows(found, FRAGMENTS)


def _lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            for doc, key, text in zip(*(part.column(c).to_pylist() for c in (*KEYS, "text"))):
                laid = [(doc, key, *tile) for tile in tiles(word_numbers((text or "").encode().split()))]
                if laid:
                    yield _rows(laid, TILES)


def _rows(rows: list[tuple], columns: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [c.split() for c in columns.split(", ")]
    values = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[k]) for v, (_, k) in zip(values, fields)], [n for n, _ in fields])


def find_runs(docs: DataFrame) -> DataFrame:
    """All runs in ``doc_id``, ``text_key`` and ``text``: start, length and period in words."""
    laid = docs.select(*KEYS, "text").mapInArrow(_lay, TILES)
    found = laid.repartition(*KEYS, "octave", "start").mapInArrow(_solve, FRAGMENTS).distinct()
    in_order = Window.partitionBy(*KEYS, "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    whole = (
        apart.withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*KEYS, "period", "run")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    )
    long = F.col("length") >= F.greatest(F.lit(WORDS), PERIODS * F.col("period"))
    return whole.where(long).select(*KEYS, "start", "length", "period")


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            counts, texts = [], []
            for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                words = (text or "").encode().split()
                counts.append(len(words))
                if runs:
                    change = np.zeros(len(words) + 1, np.int64)
                    for run in runs:
                        change[run["start"] + run["period"]] += 1
                        change[run["start"] + run["length"]] -= 1
                    words = [words[i] for i in np.flatnonzero(change.cumsum()[:-1] == 0)]
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), part.column("runs"), pa.array(texts).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """For each row of ``doc_id`` and ``text``: its runs in order of start and period, the
    text without their repeats (words joined by one space), the longest run (of equal
    ones the first, then that of the smallest period), and digests of both."""
    keyed = docs.select(F.col("doc_id").cast("long"), "text").withColumn("text_key", F.xxhash64("text"))
    in_text = F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")
    runs = find_runs(keyed).groupBy(*KEYS).agg(in_text).withColumnsRenamed({"doc_id": "run_doc", "text_key": "run_key"})
    same = F.col("doc_id").eqNullSafe(F.col("run_doc")) & (F.col("text_key") == F.col("run_key"))
    collapsed = keyed.join(runs, same, "left").select("doc_id", "text", "runs").mapInArrow(_collapse, COLLAPSED)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("first"), (-r["period"]).alias("least"), r.alias("run")))
    )["run"]
    listed = collapsed.withColumn("runs", F.coalesce("runs", F.array().cast(RUNS))).withColumn("longest", longest)
    return listed.select(
        "doc_id",
        "n_words",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "runs",
        "collapsed",
    )
