"""Corpus operators against brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scantrail.llm import (
    contamination,
    languages,
    licenses,
    neighbours,
    repeats,
    similar_sets,
    token_archive,
    token_counts,
    web_archive,
    windows,
)
from scantrail.llm.common import tokenizer_file, work_folder
from scantrail.llm.subwords import SubwordEncoder

COMMON = "the cat sat on a mat and looked at rain falling over quiet hills near old stone walls".split()


def prose(seed: int, n: int) -> str:
    """Made-up text: random words from a small vocabulary and numbers."""
    rng = np.random.default_rng(seed)
    return " ".join(COMMON[i] if i < len(COMMON) else f"w{i}" for i in rng.integers(0, 400, n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Plain, copied, edited, empty, tiny and long texts, with license lines."""
    long, other = prose(1, 300), prose(2, 200)
    edited = long.split()
    edited[100] = "changed"
    passage = " ".join(prose(3, 60).split())
    return {
        0: long,
        1: " ".join(edited),
        2: long,
        3: None,
        4: "",
        5: "one two",
        6: "one two",
        7: other + " " + passage + " Released under the MIT License.",
        8: prose(4, 150) + "\n" + passage + "\n" + prose(5, 90),
        9: "é" * 120 + " Licensed under the Apache License, Version 2.0 and CC BY-NC 4.0",
        10: " \n\t  ",
        11: "x" * 3000,
        12: "x" * 90,
        13: prose(6, 4000),
        14: "<|endoftext|> is ordinary text here",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With an extra column whose name an operator uses too."""
    rows = [(i, t, "en", "src1", len(t or ""), i) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, start long"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def ids(texts):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_parts_of_the_latest_texts_stay_known():
    coder = SubwordEncoder(tokenizer_file("byte_bpe_50k.json"), most=3)
    coder.encode(["one two"])
    coder.encode(["three two four"])
    assert set(coder.known) == {"three", " two", " four"}


def test_texts_cut_in_parts_have_the_ids_of_whole_texts():
    coder = SubwordEncoder(tokenizer_file("byte_bpe_50k.json"), most=500)
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rng = np.random.default_rng(7)
    letters = list(" \n\t\x1c\x85\u00a0ab'sétll!?.,_-09²一\u200b\u0300")
    odd = ["".join(rng.choice(letters, 40)) for _ in range(2000)] + ["\n" * 200_000, "we'd <|endoftext|>", "a  <|endoftext|>b c", "", None]
    for _ in range(2):
        for text, found in zip(odd, coder.encode(odd)):
            assert found.tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_token_archive_gives_every_id_back(spark, docs, ids):
    path = work_folder(spark, "test")
    token_archive.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"))
    start = 0
    for row in token_archive.read_tokens(spark, path).orderBy("doc_id").collect():
        expected = [*ids[row.doc_id], 2]
        assert (row.start, row.n_tokens) == (start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)


def test_windows_hold_each_id_once(docs, ids):
    rows = windows.pack_windows(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    held, laid = defaultdict(int), defaultdict(list)
    for r in rows:
        own = [*ids[r.doc_id], 1]
        assert r.doc_tokens == len(own) and r.ids_crc32 == crc(own[r.start : r.start + r.length])
        held[r.doc_id] += r.length
        laid[r.sequence_id].append((r.offset, r.length))
    assert held == {i: len(v) + 1 for i, v in ids.items()}
    for pieces in laid.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= windows.CAPACITY


def test_differencing_balances_and_adds_windows_until_all_fit():
    sizes = np.array([8, 7, 6, 5, 4])
    placed = windows.balanced(sizes, 2)
    assert sorted(np.bincount(placed, sizes, 2).tolist()) == [14, 16]
    placed, k = windows.spread(np.array([6, 6, 6]), 9)
    assert k == 3 and sorted(placed) == [0, 1, 2]


def parsed_record(record: bytes) -> tuple[dict, bytes]:
    """Fields and payload of one record, read by the length that it states."""
    lines, rest = record.split(b"\r\n\r\n", 1)
    version, *lines = lines.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    assert version == "WARC/1.0" and rest[length:] == b"\r\n\r\n"
    return fields, rest[:length]


def test_web_archive_reconstructs_records(spark):
    page = "<html>" + "a" * 1200
    rows = [(1, "http://a.example/", page), (2, None, page), (3, "http://b.example/\r\nX: y", "short"), (4, "u", "short"), (5, "u", None)]
    path = work_folder(spark, "test")
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in web_archive.read_records(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None),
    }
    for i, _, html in rows:
        payload = (html or "").encode()
        assert bytes(found[i].payload) == payload and found[i].payload_digest == hashlib.sha1(payload).hexdigest()
        fields, held = parsed_record(bytes(found[i].record))
        assert held == payload and found[i].payload_bytes == len(payload)
        assert fields["WARC-Type"] == found[i].record_type and fields["WARC-Record-ID"] == f"<urn:page:{i}>"
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_repeats_match_a_scan_of_all_strings(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        strings = [data[j : j + 50] for j in range(len(data) - 49)]
        for j, s in enumerate(strings):
            gone[j : j + 50] |= s in seen
        seen.update(strings)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int(np.sum(gone & ~np.append(False, gone[:-1]))) if len(gone) else 0
        expected[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    found = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_texts_under_one_id_lose_only_their_own_repeats(spark):
    """Made-up texts; three that differ stand under one document id, one of them twice."""
    first, second, alone = (prose(seed, 40) for seed in (21, 22, 23))
    rows = [(0, first), (1, second), (5, alone + first), (5, second + alone), (5, second + alone), (5, "short"), (6, "last")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.remove_repeats(docs).where("doc_id = 5").collect()
    assert sorted(r.kept for r in found) == sorted([alone, alone, alone, "short"])
    left = corpus_pipeline.without_repeats(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == sorted(
        [(0, first), (1, second), (5, alone), (5, alone), (5, alone), (5, "short"), (6, "last")]
    )


def test_loser_tree_merges_front_coded_runs():
    rng = np.random.default_rng(0)
    strings = [bytes(rng.integers(97, 99, 12).astype(np.uint8)) for _ in range(300)]
    shared = lambda a, b: len(os.path.commonprefix([a, b]))
    runs = []
    for r in range(5):
        run = sorted(set(strings[r::5]))
        runs.append(iter([(shared(a, b), b[shared(a, b) :]) for a, b in zip([b"", *run], run)]))
    out = list(repeats.merged(runs))
    merged = [text for _, _, text in out]
    assert merged == sorted(t for r in range(5) for t in set(strings[r::5]))
    assert [n for n, _, _ in out[1:]] == [shared(a, b) for a, b in zip(merged, merged[1:])]


def test_groups_match_all_pairs(spark, docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.group_similar(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert group[1] == group[2] == 0 and group[6] == 5


def test_contamination_finds_exact_and_changed_passages(spark, docs, texts):
    changed = texts[7].split()[200:260]
    changed[30] = "other"
    items = [(0, " ".join(texts[8].split()[150:210])), (1, " ".join(changed)), (2, prose(99, 40)), (3, "too short"), (4, None)]
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(7, 0), (8, 0), (7, 1), (8, 1)}
    assert all((r.similarity == 1) == (r.item_id == 0) for r in found)


def test_contamination_finds_copies_of_items_of_few_words(spark):
    clause = "床前明月光疑是地上霜"
    rows = [(1, f"某人说，{clause}。"), (2, "Some Extraordinarily complicated thermodynamics!"), (3, "of the and"), (4, prose(31, 50))]
    items = [(0, clause), (1, "extraordinarily complicated thermodynamics"), (2, "of the and")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words, r.similarity) for r in found} == {(1, 0, 1, 1, 1), (2, 1, 1, 3, 1)}


def test_neighbours_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 24))
    vectors[300:340] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] * 24), (1060, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), abs=1e-12)
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        hits += len(set(best) & set(found[q]))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 20 * 30
    assert found[0] == list(range(300, 320))


def test_neighbours_recall_with_uneven_lengths(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((2000, 16)) * rng.lognormal(0, 1, (2000, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    hits = 0
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect():
        scores = vectors @ vectors[r.query_id]
        scores[r.query_id] = -np.inf
        hits += r.score >= np.sort(scores)[-20] - 1e-9
    assert hits >= 0.9 * 20 * 100


def test_neighbours_of_few_vectors_are_all_others(spark):
    vectors = np.random.default_rng(5).standard_normal((16, 8))
    rows = [(min(i, 12), v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id in (0, 5)")).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {0: 15, 5: 15}


def test_repeated_vectors_give_no_neighbour_twice(spark):
    vectors = np.random.default_rng(6).standard_normal((120, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    once = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), probed=1.0)
    table = table.union(table).union(table)
    again = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), probed=1.0)
    key = lambda r: (r.query_id, r.rank, r.vec_id)
    assert sorted(map(key, again.collect())) == sorted(map(key, once.collect()))


def test_token_counts_match_plain_dynamic_programming(docs, texts):
    scores = token_counts.piece_scores(tokenizer_file("piece_bpe_32k.model"))
    words = ["walls", "wall", "w12", "rainfall", "žluť", "a"]
    for word, n in token_counts.segment_counts(words, scores).items():
        marked = token_counts.MARK + word
        best = [(0.0, 0)]
        for end in range(1, len(marked) + 1):
            unknown = (best[-1][0] + token_counts.UNKNOWN, best[-1][1] + len(marked[end - 1].encode()))
            options = [unknown]
            options += [(best[s][0] + scores[marked[s:end]], best[s][1] + 1) for s in range(end) if marked[s:end] in scores]
            best.append(max(options, key=lambda o: o[0]))
        assert n == best[-1][1]
    found = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.n_words for r in found} == {i: len((t or "").split()) for i, t in texts.items()}


def test_license_notices_and_changed_passages(spark, docs):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[7].base_labels, found[7].n_base, found[7].score) == ("mit", 1, 1.0)
    assert (found[9].base_labels, found[9].n_base) == ("apache-2,cc-by-nc", 2)
    assert (found[3].n_words, found[3].n_base, found[3].first_word, found[3].labels) == (0, 0, None, "")
    # The passage with one word left out: diagonals on both sides of the gap are merged.
    text = next(iter(licenses.PASSAGES)).replace("charge ", "")
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.base_labels, row.labels) == ("", "mit") and 0.7 <= row.score < 1
    # Fragments of four words with others in between are no passage.
    words = next(iter(licenses.PASSAGES)).split()
    text = " ".join(" ".join(words[i : i + 4]) + " made up words" for i in range(0, len(words), 4))
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "" and row.score < 0.5


def test_languages_on_held_out_rows(spark):
    """Made-up texts in two languages; every fifth row doesn't declare its own."""
    words = {"en": COMMON, "de": "der hund schläft über dem hügel während regen auf die alte mauer fällt".split()}
    rng = np.random.default_rng(5)
    rows = []
    for i in range(200):
        name = ("en", "de")[i % 2]
        rows.append((i, " ".join(rng.choice(words[name], 30)), None if i % 5 == 0 else name, f"www.site{i % 3}.{name}"))
    rows += [(200, None, "en", None), (201, "12 + 7", None, None)]
    found = languages.identify_languages(
        spark.createDataFrame(rows, "id long, text string, declared string, host string")
    ).collect()
    assert {r.id: r.language for r in found} == {i: ("en", "de")[i % 2] for i in range(200)} | {200: None, 201: None}


def test_a_rare_language_is_known_in_a_large_table(spark):
    """Made-up texts: three among many thousands declare Czech."""
    common = spark.range(40_000).selectExpr(
        "id", "'the cat sat on a mat and looked at rain' as text", "'en' as declared", "'a.org' as host"
    )
    rare = [(i, "příliš žluťoučký kůň úpěl ďábelské ódy", "cs", "b.org") for i in range(50_000, 50_003)]
    found = languages.identify_languages(common.union(spark.createDataFrame(rare, common.schema)))
    assert {r.language for r in found.where("id >= 50000").collect()} == {"cs"}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        windows.pack_windows(none, tokenizer_file("byte_bpe_50k.json")),
        repeats.remove_repeats(none),
        similar_sets.group_similar(none),
        contamination.find_contamination(docs, items),
        neighbours.nearest_neighbours(vectors, vectors),
        token_counts.count_tokens(none, tokenizer_file("piece_bpe_32k.model")),
        licenses.scan_licenses(none),
        languages.identify_languages(languages.document_rows(none)),
    ):
        assert result.count() == 0


def test_pipeline_stage_keeps_columns_of_any_name(spark):
    passage = prose(9, 60)
    rows = [(1, passage, 5, "a", "x"), (2, "before " + passage + " after", 9, "b", "y"), (3, passage, 5, "c", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string, text_key string")
    out = {r.doc_id: r for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert set(out) == {1, 2} and out[1].text == passage and out[2].text == "before  after"
    assert (out[2].kept, out[2].text_key, out[2].n_chars) == ("b", "y", len(out[2].text))
