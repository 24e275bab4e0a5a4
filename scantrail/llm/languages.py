"""Language identification from text and from what surrounds it.

Four kinds of evidence are combined by Bayes' rule:

* the text: naive Bayes over byte trigrams, fitted for each language that any row
  declares, on a bounded sample of its rows;
* the language that the markup or the record declares;
* the suffix of the address (``.de``);
* the host's own mix of languages, as a prior. A host with few texts leans on its
  site, a site on the whole corpus (hierarchical smoothing).

How much a declaration, suffix or host says is counted over the whole corpus by
grouped aggregation, against the languages that the texts alone suggest.

A text without letters, null and empty ones included, has no language: its row
has a null ``language`` and confidence 0. Missing declarations and hosts say
nothing. Repeated rows are judged alike. An empty table, or one without any
declared language, gives rows without a language. Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scantrail.llm.common import slices, stored, text_bytes
from scantrail.llm.wordhash import LOWER, byte_class

#: Trigrams are counted in so many cells.
CELLS = 1 << 15
#: Text counts as at most so many independent trigrams: neighbours overlap, and a
#: long text must not outweigh all else on a slight lean.
INDEPENDENT = 60
#: Pseudo-counts with which a host leans on its site and a site on the corpus.
LEAN = 20.0
LETTER = byte_class(bytes([*range(0x61, 0x7B), *range(0xC3, 0xF5)]))


def _cells(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of each byte's trigram (-1 where no letter takes part), the
    offsets of the texts, and the number of letters in each."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    letter = LETTER[data]
    # All that isn't a letter or a byte after one counts as a single space.
    code = np.where(letter | (data >= 0x80), data, 32).astype(np.uint32)
    cells = np.full(len(data), -1, np.int64)
    if len(data) > 2:
        joined = (code[:-2] * 1_000_003 + code[1:-1]) * 1_000_003 + code[2:]
        joined ^= joined >> np.uint32(15)
        cells[:-2] = np.where(letter[1:-1], (joined % CELLS).astype(np.int64), -1)
    for back in (1, 2):  # no trigram spans two texts
        at = bounds[1:] - back
        cells[at[at >= bounds[:-1]]] = -1
    sums = np.concatenate(([0], np.cumsum(letter)))
    return cells, bounds, sums[bounds[1:]] - sums[bounds[:-1]]


def fit_trigrams(labelled: DataFrame, rows_each: int = 1500) -> tuple[list[str], np.ndarray]:
    """Log probabilities of each cell for each declared language, from ``text`` of
    about ``rows_each`` of its rows, or all if there are fewer. The rows are those with
    the smallest hashes of their ids; what reaches the driver is a few tables of fixed
    size for each language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in slices(batch, "text", 1_000_000):
                cells, bounds, _ = _cells(rows.column("text"))
                for at, name in enumerate(rows.column("declared").to_pylist()):
                    own = cells[bounds[at] : bounds[at + 1]]
                    sums[name] = sums.get(name, 0) + np.bincount(own[own >= 0], minlength=CELLS)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(sums), pa.string()),
                pa.array([zlib.compress(v.astype("<i8").tobytes()) for v in sums.values()], pa.binary()),
            ],
            names=["declared", "counts"],
        )

    usable = labelled.where("declared is not null and text is not null").withColumn("place", F.xxhash64("id"))
    # Hashes are spread evenly, so a bound on them takes a known share of the rows. The
    # smallest one is always within it, so no language is left without a row.
    share = F.least(F.lit(1.0), rows_each / F.count("*"))
    bounds = usable.groupBy("declared").agg(
        F.greatest(F.min("place").cast("double"), (share * 2 - 1) * 2.0**63).alias("last")
    )
    # There is one bound for each language, so they are sent to the texts and not the
    # other way round; a few tasks then count, whatever the size of the corpus.
    chosen = usable.join(F.broadcast(bounds), "declared").where("cast(place as double) <= last")
    sample = chosen.select("declared", "text").repartition(8)
    total: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(counted, "declared string, counts binary").collect():
        total[row.declared] = total.get(row.declared, 0) + np.frombuffer(zlib.decompress(row.counts), "<i8")
    names = sorted(total)
    if not names:
        return [], np.zeros((CELLS, 0), np.float32)
    counts = np.array([total[n] for n in names]) + 0.5
    return names, np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32)


def _text_evidence(rows: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """Adds ``likelihoods``, one log value for each language, null without letters."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                cells, bounds, letters = _cells(part.column("text"))
                used = np.concatenate(([0], np.cumsum(cells >= 0)))[bounds]
                n = np.diff(used)
                scale = np.minimum(1, INDEPENDENT / np.maximum(n, 1))
                cells = cells[cells >= 0]
                logs = []
                for column in range(len(names)):
                    sums = np.concatenate(([0], np.cumsum(table[:, column][cells], dtype=np.float64)))
                    logs.append((sums[used[1:]] - sums[used[:-1]]) * scale)
                values = np.array(logs).T if names else np.zeros((len(n), 0))
                found = [v.tolist() if k and names else None for v, k in zip(values, letters)]
                kept = [part.column(c) for c in ("id", "declared", "host")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(found, pa.list_(pa.float64()))], names=["id", "declared", "host", "likelihoods"]
                )

    kind = dict(rows.dtypes)["id"]
    return rows.select("id", "declared", "host", "text").mapInArrow(
        judged, f"id {kind}, declared string, host string, likelihoods array<double>"
    )


def identify_languages(rows: DataFrame, least: float = 0.5) -> DataFrame:
    """Judge ``id``, ``text``, ``declared`` and ``host``.

    Returns ``id``, ``language`` (null if no language reaches ``least``), its
    ``confidence`` and ``text_language``, what the text alone suggests.
    """
    rows = rows.select(
        "id",
        F.col("text"),
        F.nullif(F.lower(F.trim("declared")), F.lit("")).alias("declared"),
        F.lower("host").alias("host"),
    )
    names, table = fit_trigrams(rows)
    judged = stored(_text_evidence(rows, names, table), "languages")
    if not names:
        return judged.select(
            "id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
            F.lit(None).cast("string").alias("text_language"),
        )
    languages = F.array(*map(F.lit, names))
    best = lambda values: F.when(
        values.isNotNull(), F.element_at(languages, F.array_position(values, F.array_max(values)).cast("int"))
    )
    labels = F.split("host", r"\.")
    dotted = F.contains("host", F.lit("."))
    judged = (
        judged.withColumn("text_language", best(F.col("likelihoods")))
        .withColumn("suffix", F.when(dotted, F.element_at(labels, -1)))
        .withColumn("site", F.when(dotted, F.array_join(F.slice(labels, -2, 2), ".")).otherwise(F.col("host")))
    )

    counts = [F.count_if(F.col("text_language") == n).cast("double").alias(f"n_{i}") for i, n in enumerate(names)]
    grouped = judged.groupBy("declared", "suffix", "site", "host").agg(*counts)
    sums = lambda *keys: grouped.groupBy(*keys).agg(*(F.sum(f"n_{i}").alias(f"n_{i}") for i in range(len(names))))
    own = F.array(*(F.col(f"n_{i}") for i in range(len(names))))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)

    def smoothed(counts: Column, parent: Column) -> Column:
        """Shares of the languages, leaning on the parent's with few texts."""
        return F.zip_with(counts, parent, lambda n, p: (n + LEAN * p) / (total(counts) + LEAN))

    overall = sums().select(F.transform(own, lambda n: (n + 1) / (total(own) + len(names))).alias("corpus_mix"))
    sites = sums("site").crossJoin(F.broadcast(overall)).select("site", smoothed(own, F.col("corpus_mix")).alias("site_mix"))
    hosts = sums("site", "host").join(sites, "site").select("host", smoothed(own, F.col("site_mix")).alias("prior"))

    def ratio(key: str) -> DataFrame:
        """Log of how much likelier each language is with this value than without."""
        given = sums(key).where(F.col(key).isNotNull()).crossJoin(F.broadcast(overall))
        mix = smoothed(own, F.col("corpus_mix"))
        return given.select(key, F.zip_with(mix, "corpus_mix", lambda p, q: F.log(p / q)).alias(f"{key}_ratio"))

    silent = F.array(*(F.lit(0.0) for _ in names))
    parts = (
        judged.join(hosts, "host", "left")
        .join(ratio("declared"), "declared", "left")
        .join(ratio("suffix"), "suffix", "left")
        .crossJoin(F.broadcast(overall))
    )
    log_prior = F.transform(F.coalesce("prior", "corpus_mix"), lambda p: F.log(p))
    score = F.col("likelihoods")
    for term in (log_prior, F.coalesce("declared_ratio", silent), F.coalesce("suffix_ratio", silent)):
        score = F.zip_with(score, term, lambda a, b: a + b)
    weights = F.transform("score", lambda s: F.exp(s - F.array_max("score")))
    sure = F.coalesce(1 / total(F.col("weights")), F.lit(0.0))
    return (
        parts.withColumn("score", score)
        .withColumn("weights", weights)
        .select("id", F.when(sure >= least, best(F.col("score"))).alias("language"), sure.alias("confidence"), "text_language")
    )


def document_rows(docs: DataFrame) -> DataFrame:
    """A corpus's documents as evidence: the source takes the host's place."""
    return docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))


def page_rows(pages: DataFrame) -> DataFrame:
    """Web pages as evidence: text without markup, the ``lang`` attribute, the host."""
    html = F.col("html")
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    declared = F.regexp_extract(html, r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)
    host = F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)
    return pages.select(F.col("page_id").alias("id"), text.alias("text"), declared.alias("declared"), host.alias("host"))
