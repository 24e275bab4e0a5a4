"""Token counts under a unigram vocabulary, by dynamic programming over a trie.

A document's count is the sum over its words of the pieces in each word's most
likely segmentation. Each task inserts the distinct words of a run of texts in a
trie, by sorting them: words that share a prefix are neighbours. The best scores
up to each character (the forward pass) are computed once for each trie node
and kept on a stack while its words last; a word's count is read off at its
terminal node. So the work follows distinct prefixes, not words, and nothing is
shuffled.

Words are what white space separates, each with the vocabulary's word mark before
it. A character that no piece covers costs ``UNKNOWN`` and counts its UTF-8 bytes.
Null and empty texts have no words and no tokens. Repeated rows are counted alike.
An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from scantrail.llm.common import slices

MARK = "▁"
#: Log score of a character outside the vocabulary; below that of any piece.
UNKNOWN = -30.0
COUNTS = "doc_id long, n_words long, n_tokens long"


@lru_cache(maxsize=2)
def piece_scores(path: str) -> dict[str, float]:
    """Log scores of the text pieces in a SentencePiece vocabulary file.

    Its pieces are ordered by frequency, so a piece's probability is taken to
    fall with its place in that order (Zipf's law).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordered = sorted(
        (i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))),
        key=lambda i: (-model.get_score(i), i),
    )
    total = log(sum(1 / (place + 1) for place in range(len(ordered))))
    return {model.id_to_piece(i): -log(place + 1) - total for place, i in enumerate(ordered)}


def segment_counts(words: list[str], scores: dict[str, float]) -> dict[str, int]:
    """Pieces in the best segmentation of each word; of equal scores, the one with
    the longer last piece holds.

    ``best[i]`` and ``count[i]`` belong to the trie node that the first ``i``
    characters lead to. The next word in order keeps them up to the prefix that it
    shares with the one before.
    """
    longest = max(map(len, scores), default=1)
    get = scores.get
    counts = {}
    best, count = [0.0], [0]
    before = ""
    for word in sorted(set(words)):
        marked = MARK + word
        shared, most = 0, min(len(before), len(marked))
        while shared < most and before[shared] == marked[shared]:
            shared += 1
        del best[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(marked) + 1):
            high, pieces = best[end - 1] + UNKNOWN, count[end - 1] + len(marked[end - 1].encode())
            for start in range(max(0, end - longest), end):
                score = get(marked[start:end])
                if score is not None and best[start] + score > high:
                    high, pieces = best[start] + score, count[start] + 1
            best.append(high)
            count.append(pieces)
        counts[word] = count[-1]
        before = marked
    return counts


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words and tokens of each document's whole text, from ``doc_id`` and ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = piece_scores(vocabulary)
        for batch in batches:
            for rows in slices(batch, "text", 8_000_000):
                texts = [(text or "").split() for text in rows.column("text").to_pylist()]
                counts = segment_counts([w for words in texts for w in words], scores)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()),
                        pa.array([len(words) for words in texts], pa.int64()),
                        pa.array([sum(map(counts.__getitem__, words)) for words in texts], pa.int64()),
                    ],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(counted, COUNTS)
