"""License phrases in texts, found by diagonal voting.

The hashes of all runs of three words are joined with their places in license
phrases. A text that quotes a phrase matches it at a constant offset, so matches
are counted for each diagonal (place in the text less place in the phrase).
A diagonal with a vote from every run of the phrase is a verbatim quotation.
Neighbouring diagonals are merged, since a word inserted or left out shifts the
rest. A merged span is verified by how much of the phrase stands in it, and how much
else: foreign words between fragments count against it.

Null and empty texts give a row with 0 words and no label. Rows that repeat a
document count as one. An empty table gives an empty result. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scantrail.llm.common import slices
from scantrail.llm.wordhash import byte_class, grams, words_of

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD = byte_class(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
RUN = 3
#: Phrases that name a license if they are quoted word for word.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Longer phrases from the licenses' own texts, found also when slightly changed.
PASSAGES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "licensed under the gnu general public license version": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution noncommercial": "cc-by-nc",
}
ROWS = "doc_id long, place int, run long"


def phrase_runs(phrases: list[str]) -> list[tuple[int, int, int]]:
    """(phrase number, place, hash) of every run of words in the phrases."""
    words = words_of(pa.array(phrases), WORD)
    hashes, at = grams(words, RUN)
    rows = words.rows[at]
    return list(zip(rows.tolist(), (at - words.firsts[rows]).tolist(), hashes.view(np.int64).tolist()))


def scan_licenses(docs: DataFrame, least: float = 0.7, drift: int = 3) -> DataFrame:
    """Find licenses in ``doc_id`` and ``text``; one row for each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of verbatim
    notices; ``labels`` adds passages of which a share of ``least`` stands in a
    span of the text, on diagonals at most ``drift`` apart. ``score`` is the largest share found.
    """
    spark = docs.sparkSession
    phrases = [*NOTICES, *PASSAGES]
    labels = [*NOTICES.values(), *PASSAGES.values()]
    found = phrase_runs(phrases)
    runs = [sum(p == i for p, _, _ in found) for i in range(len(phrases))]
    table = spark.createDataFrame(
        [(p, at, run, labels[p], runs[p], p < len(NOTICES)) for p, at, run in found],
        "phrase int, phrase_place int, run long, label string, runs int, notice boolean",
    )

    def rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every run of words, and for each document a row without a run that
        holds its number of words."""
        for batch in batches:
            for rows in slices(batch, "text", 1_000_000):
                words = words_of(rows.column("text"), WORD)
                hashes, at = grams(words, RUN)
                ids = rows.column("doc_id").cast(pa.int64())
                counts = pa.nulls(len(ids), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(words.firsts), pa.int32()), counts], names=["doc_id", "place", "run"]
                )
                of = words.rows[at]
                place = pa.array(at - words.firsts[of], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(of)), place, pa.array(hashes.view(np.int64))], names=["doc_id", "place", "run"]
                )

    matches = (
        docs.select("doc_id", "text")
        .mapInArrow(rolling, ROWS)
        .join(F.broadcast(table), "run", "left")
        .where(F.col("phrase").isNotNull() | F.col("run").isNull())
    )
    diagonals = matches.groupBy(
        "doc_id", "phrase", "label", "runs", "notice", (F.col("place") - F.col("phrase_place")).alias("diagonal")
    ).agg(
        F.collect_set("phrase_place").alias("seen"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
    )
    in_order = Window.partitionBy("doc_id", "phrase").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > drift
    spans = (
        diagonals.withColumn("quoted", F.col("notice") & (F.size("seen") == F.col("runs")))
        .withColumn("new_span", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("new_span").over(in_order))
        .groupBy("doc_id", "phrase", "label", "runs", "notice", "span")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("votes"),
            F.min("first_place").alias("first_place"),
            F.max("last_place").alias("last_place"),
            F.count_if("quoted").alias("quotations"),
            F.min(F.when(F.col("quoted"), F.col("diagonal"))).alias("first_word"),
            F.max(F.when(F.col("quoted"), F.col("diagonal"))).alias("last_word"),
        )
        .withColumn("length", F.greatest("runs", F.col("last_place") - F.col("first_place") + 1))
        .withColumn(
            "share",
            F.when(F.col("quotations") > 0, 1.0).when(F.col("phrase").isNotNull(), F.col("votes") / F.col("length")),
        )
    )
    quoted = F.col("quotations") > 0
    joined = lambda where: F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")
    return spans.groupBy("doc_id").agg(
        F.max(F.when(F.col("phrase").isNull(), F.col("last_place"))).cast("long").alias("n_words"),
        F.sum("quotations").alias("n_base"),
        F.min("first_word").cast("long").alias("first_word"),
        F.max("last_word").cast("long").alias("last_word"),
        joined(quoted).alias("base_labels"),
        joined(quoted | ~F.col("notice") & (F.col("share") >= least)).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
