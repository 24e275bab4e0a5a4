"""Periodic runs against a search of all periods at all places, on texts made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np

from scantrail.llm.periodic_runs import collapse_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in order of start and period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def odd_texts() -> dict[int, str | None]:
    rng = np.random.default_rng(7)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "a " * 5, 4: "a " * 6, 5: "a\tb\n" * 4, 6: "a b " * 3 + "a"}
    for i in range(7, 60):
        # Few different words, so that short runs come about by chance.
        texts[i] = " ".join(f"w{w}" for w in rng.integers(0, 2 + i % 3, int(rng.integers(5, 200))))
    for i in range(60, 90):
        parts = []
        for _ in range(4):
            phrase = [f"p{w}" for w in rng.integers(0, 50, int(rng.integers(1, 90)))]
            stretch = phrase * int(rng.integers(1, 9))
            parts += stretch[: len(stretch) - int(rng.integers(0, len(phrase)))]
        texts[i] = " ".join(parts)
    # Runs over several tiles, and one nested in the period of another.
    texts[90] = "x y z " + "same " * 9000 + "end"
    texts[91] = " ".join([*map(str, range(1500)), *["b"] * 9] * 5)
    texts[92] = " ".join(map(str, range(3000)))
    return texts


def test_runs_match_a_full_search(spark):
    texts = odd_texts()
    rows = [(i, text, 1) for i, text in texts.items()] + [(5, texts[5], 1), (None, "n " * 8, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period int").repartition(3)
    out = collapse_runs(docs).collect()
    assert len(out) == len(rows)
    for row in out:
        words = ("n " * 8 if row.doc_id is None else texts[row.doc_id] or "").split()
        # A search of all places takes too long for the longest text, whose run is known.
        runs = [(3, 9000, 1)] if row.doc_id == 90 else all_runs(words)
        assert [(r.start, r.length, r.period) for r in row.runs] == runs, row.doc_id
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert row.collapsed == kept
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        listed = "".join("%d,%d,%d\n" % run for run in runs)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_texts_under_one_id_keep_their_own_runs(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (1, "h " * 7)], "doc_id long, text string")
    assert sorted(r.collapsed for r in collapse_runs(docs).collect()) == ["a b c d e f g", "h"]


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
