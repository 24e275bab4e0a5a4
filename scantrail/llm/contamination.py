"""Benchmark passages in a corpus, found by SimHash and verified exactly.

Only DataFrame and SQL functions are used.

1. Windows: a window has as many words as a benchmark item and lies where the
   text shares a run of five words with it (all words of a shorter item). A window without such a run has
   similarity 0, so none that matters is left out.
2. Fingerprints: each window and item gets a 64-bit SimHash of its weighted
   shingles (runs of five words).
3. Blocks: fingerprints are cut in ``RADIUS + 1`` blocks. Two fingerprints that
   differ in at most ``RADIUS`` bits agree in a whole block, so a join on blocks
   finds every pair within the radius.
4. Verification: the exact weighted Jaccard similarity of the shingles decides.

Words are runs of letters and digits in lower case. A shingle weighs as much as it
has characters, so that strings of small words count less. An item of fewer than five
words is a single shingle; one of under ``LEAST_BYTES`` can't be told from chance and
matches nothing. Null and empty texts match
nothing. Rows that repeat a document or an item give one row. Empty tables give an
empty result. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
#: Letters and digits in UTF-8 that an item of fewer words than a shingle must have: four
#: words of six Latin letters, or a clause of eight Chinese characters.
LEAST_BYTES = 24
#: Bits in which a fingerprint may differ. At a similarity of 0.75, SimHashes of 64
#: bits differ in 11 on average, with a standard deviation of 3.
RADIUS = 19
#: First bit of each block and of the one after the last: 21 bounds of 20 blocks.
BOUNDS = [round(64 * i / (RADIUS + 1)) for i in range(RADIUS + 2)]
#: An item table with more runs of words than this is joined by shuffling.
MOST_BROADCAST = 1_000_000


def once(value: Column) -> Column:
    """The value itself, computed once for each row. Spark merges a column's
    expression into those that use it, and would compute it anew for each use, but
    it doesn't do so across explode."""
    return F.explode(F.array(value))


def words(text: str) -> Column:
    """The words of a text column, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def runs(column: str, length: int = SHINGLE) -> Column:
    """A 56-bit hash, shifted left by 8, of each run of ``length`` words."""
    each = ", ".join(f"get({column}, i + {k})" for k in range(length))
    return F.expr(
        f"if(size({column}) >= {length},"
        f" transform(sequence(0, size({column}) - {length}), i -> xxhash64({each}) & -256L), array())"
    )


def weighted_shingles(column: str) -> Column:
    """Distinct shingles, or all words as one if they are fewer; the low 8 bits of each
    hold its weight."""
    each = ", ".join(f"get({column}, i + {k})" for k in range(SHINGLE))
    length = " + ".join(f"coalesce(length(get({column}, i + {k})), 0)" for k in range(SHINGLE))
    return F.expr(
        f"array_distinct(transform(sequence(0, greatest(0, size({column}) - {SHINGLE})),"
        f" i -> (xxhash64({each}) & -256L) | cast(least(255, {length}) as bigint)))"
    )


def simhash(shingles: str) -> Column:
    """Bit i is set if the shingles whose hash has bit i set weigh over half. Hashes
    are taken anew, since the low bits of a shingle are its weight."""
    return F.expr(f"""
        aggregate(
          transform(
            aggregate(
              {shingles}, array_repeat(0L, 64),
              (sums, s) -> zip_with(sums, sequence(0, 63),
                (n, i) -> n + if(getbit(xxhash64(s), i) = 1, s & 255L, -(s & 255L)))),
            (n, i) -> if(n > 0, shiftleft(1L, i), 0L)),
          0L, (all, bit) -> all | bit)""")


def blocks(fingerprint: str) -> Column:
    """(number, bits) of each block of a fingerprint."""
    cut = [
        f"struct({i} as number, shiftrightunsigned({fingerprint}, {a}) & {(1 << (b - a)) - 1}L as bits)"
        for i, (a, b) in enumerate(zip(BOUNDS, BOUNDS[1:]))
    ]
    return F.expr(f"array({', '.join(cut)})")


def find_contamination(docs: DataFrame, items: DataFrame, least: float = 0.75) -> DataFrame:
    """Passages of ``items`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    One row for each document and item with a window of similarity ``least`` or
    more: that of the most similar window, with its first word and its length.
    """
    known = (
        items.select("item_id", once(words("text")).alias("item_words"))
        .where((F.size("item_words") >= SHINGLE) | (F.octet_length(F.array_join("item_words", "")) >= LEAST_BYTES))
        .distinct()
        .withColumn("item_size", F.size("item_words"))
    )
    short = [F.when(F.col("item_size") == n, runs("item_words", n)) for n in range(1, SHINGLE)]
    item_runs = F.coalesce(*short, runs("item_words"))
    anchors = known.select("item_size", F.posexplode(item_runs).alias("item_place", "run")).distinct()
    if anchors.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        anchors = F.broadcast(anchors)

    # Texts are cut in runs of fewer words only if there are items of so few.
    lengths = [row.n for row in known.select(F.least("item_size", F.lit(SHINGLE)).alias("n")).distinct().collect()]
    windows = (
        docs.select("doc_id", once(words("text")).alias("words"))
        .withColumn("runs", F.explode(F.array(*(runs("words", n) for n in sorted(lengths) or [SHINGLE]))))
        .select("doc_id", "words", F.posexplode("runs").alias("place", "run"))
        .join(anchors, "run")
        .withColumn("first_word", F.greatest(F.lit(0), F.col("place") - F.col("item_place")))
        .select("doc_id", "first_word", F.slice("words", F.col("first_word") + 1, F.col("item_size")).alias("words"))
        .distinct()
    )
    # Windows with equal words are judged once.
    texts = (
        windows.select("words")
        .distinct()
        .withColumn("shingles", once(weighted_shingles("words")))
        .withColumn("fingerprint", once(simhash("shingles")))
    )
    targets = known.select("item_id", once(weighted_shingles("item_words")).alias("item_shingles")).withColumn(
        "item_fingerprint", once(simhash("item_shingles"))
    )
    near = (
        texts.withColumn("block", F.explode(blocks("fingerprint")))
        .join(targets.withColumn("block", F.explode(blocks("item_fingerprint"))), "block")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
    )
    weight = lambda shingles: F.aggregate(shingles, F.lit(0).cast("long"), lambda n, s: n + s.bitwiseAND(F.lit(255)))
    shared = weight(F.array_intersect("shingles", "item_shingles"))
    verified = (
        near.withColumn("shared", once(shared))
        .withColumn(
            "similarity", F.col("shared") / (weight(F.col("shingles")) + weight(F.col("item_shingles")) - F.col("shared"))
        )
        .where(F.col("similarity") >= least)
        .select("words", "item_id", "similarity")
        .distinct()
    )
    best = F.max(F.struct("similarity", -F.col("first_word"), F.size("words").alias("n_words"))).alias("best")
    return (
        windows.join(verified, "words")
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.n_words", "best.similarity")
    )
