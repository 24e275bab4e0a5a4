"""Quality rules against plain counts and against given labels."""

from __future__ import annotations

import os
import re
from collections import Counter

from scantrail.llm.common import read_table
from scantrail.llm.quality_votes import judge_quality

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text: str | None) -> tuple:
    """The same counts word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_counts(spark):
    """Texts made up for the test: null, empty, odd spaces, repeats that overlap, other scripts."""
    texts = [
        None, "", " \n\t\x0b ", "a a a a a", "a b c a b c a b", "one\ntwo\n one\ntwo\n\n \ntwo", "né 𝒳𝒴 <b>x</b> $5 & 7%",
        "no break is one word", "x y z " * 40, " ".join(f"w{i % 37}" for i in range(500)), "end of line\r\nend of line\r\n",
    ]
    rows = [(i, text, "clashing") for i, text in enumerate(texts)] + [(3, texts[3], "repeated row")]
    out = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert len(out) == len(rows)
    for row in out:
        want = counted(texts[row.doc_id])
        assert tuple(row[m] for m in MEASURES) == want, texts[row.doc_id]
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)


def test_verdicts_agree_with_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    judged = judge_quality(read_table(spark, folder, "documents")).where("not base_failed")
    rows = judged.join(read_table(spark, folder, "labels"), "doc_id").select("kept", "quality").collect()
    assert len(rows) > 200
    assert sum(row.kept == (row.quality == 1) for row in rows) / len(rows) > 0.95


def test_no_documents(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
