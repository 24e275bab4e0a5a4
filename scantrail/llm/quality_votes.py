"""Keep or reject documents by the votes of quality rules, weighed by how reliable they are.

Each rule looks at one measure of a text and votes for it, against it or not at all. No
labels are needed: expectation-maximisation over all documents estimates how often each
rule votes which way on good and on poor texts, and from that follows each document's
probability of being good. A document is kept if that is at least one half, so a single
unreliable rule cannot reject it and several weak signs together can.

Only patterns of votes matter, at most ``3 ** len(RULES)`` of them, so the estimation
repeats over a few counts however many documents there are. Texts are measured and
judged by Spark's own functions.

Null and empty texts have no words and are not kept. Repeated rows are judged alike. An
empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scantrail.llm.common import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
#: Fewest words of a text, and the largest percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Rule: (condition to vote against a text, condition to vote for it), over the measures.
RULES = {
    "few_symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    "mostly_letters": ("n_letters < 0.85 * word_chars", "n_letters >= 0.92 * word_chars"),
    "few_capitals": ("n_capitals > 0.3 * n_letters", "n_capitals <= 0.1 * n_letters"),
    "little_repetition": ("n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    "fresh_lines": ("n_dup_lines > 0.5 * n_lines", "n_dup_lines <= 0.1 * n_lines"),
    "varied_words": ("n_distinct_words < 0.2 * n_words", "n_distinct_words >= 0.4 * n_words"),
    "usual_words": ("word_chars not between 3 * n_words and 12 * n_words", "word_chars between 4 * n_words and 10 * n_words"),
}
AGAINST, ABSTAIN, FOR = -1, 0, 1


def _words_in_repeats(runs: str) -> Column:
    """Words in windows that the text holds twice or more, from its sorted window
    places: each adds the words that the one before does not cover."""
    places = F.sort_array(
        F.transform(
            F.filter(runs, lambda r, i: (r["run"] == F.get(runs, i - 1)["run"]) | (r["run"] == F.get(runs, i + 1)["run"])),
            lambda r: r["place"],
        )
    )
    start = F.struct(F.lit(0).alias("covered"), F.lit(-3).alias("before"))
    return F.aggregate(
        places,
        start,
        lambda a, p: F.struct((a["covered"] + F.least(F.lit(3), p - a["before"])).alias("covered"), p.alias("before")),
        lambda a: a["covered"].cast("long"),
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each document that the rules look at."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id",
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("long").alias("n_letters"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_capitals",
        "n_letters",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.transform(
            F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
        ).alias("runs"),
    )
    placed = F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("place")))
    repeated = F.size(F.array_distinct("runs")) < F.size("runs")
    return (
        counted.withColumn("runs", F.when(repeated, F.sort_array(placed)))
        .withColumn("n_repeat_words", F.coalesce(_words_in_repeats("runs"), F.lit(0)))
        .drop("runs")
    )


def rule_votes() -> dict[str, Column]:
    """The vote of each rule as a column over the measures."""
    return {
        rule: F.when(F.expr(against), AGAINST).when(F.expr(favour), FOR).otherwise(ABSTAIN)
        for rule, (against, favour) in RULES.items()
    }


def log_odds(votes: Iterable[int], weights: list[tuple[float, float]]) -> float:
    """What the votes of a pattern add up to; an abstention adds nothing."""
    return sum(pair[vote == FOR] for vote, pair in zip(votes, weights) if vote != ABSTAIN)


def estimate_reliability(votes: DataFrame, rounds: int = 100, settled: float = 1e-4) -> tuple[float, list]:
    """Log odds of a good text, and for each rule what a vote against and one for add.

    Spark counts the patterns of votes; the rounds run over those few counts. They start
    from rules that are mostly right. Each weighs the patterns by the probability of a
    good text under the last estimate, and compares how each rule votes on good and on
    poor texts. One vote of each kind is added, so that no share is 0. Rounds end when
    no weight moves by more than ``settled``.
    """
    patterns = [(tuple(row)[:-1], row["count"]) for row in votes.groupBy(*RULES).count().orderBy(*RULES).collect()]
    total = sum(n for _, n in patterns)
    prior, weights = 1.0, [(-3.0, 1.0)] * len(RULES)
    for _ in range(rounds):
        good = [n / (1 + exp(-prior - log_odds(pattern, weights))) for pattern, n in patterns]
        fitted = []
        for rule in range(len(RULES)):
            shares = []
            for vote in (AGAINST, FOR):
                cast = [i for i, (pattern, _) in enumerate(patterns) if pattern[rule] == vote]
                among_good = sum(good[i] for i in cast)
                shares.append((among_good + 1, sum(patterns[i][1] for i in cast) - among_good + 1))
            on_good, on_poor = (sum(counts) for counts in zip(*shares))
            fitted.append(tuple(log(g / on_good) - log(p / on_poor) for g, p in shares))
        moved = max(abs(new - old) for a, b in zip(fitted, weights) for new, old in zip(a, b))
        prior, weights = log((sum(good) + 1) / (total - sum(good) + 1)), fitted
        if moved <= settled:
            break
    return prior, weights


def good_probability(prior: float, weights: list[tuple[float, float]]) -> Column:
    """Probability of a good text, from the columns of its votes."""
    odds = F.lit(prior)
    for rule, (against, favour) in zip(RULES, weights):
        odds = odds + F.when(F.col(rule) == AGAINST, against).when(F.col(rule) == FOR, favour).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measures, votes, probability of a good text and verdict for each row of
    ``doc_id`` and ``text``. Texts of fewer than 50 words, or with more than half of
    their words in repeated windows, fail outright and are not learned from."""
    measures = stored(text_measures(docs), "text_measures")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    votes = measures.withColumns({"base_failed": failed} | rule_votes())
    found = estimate_reliability(votes.where("not base_failed"))
    return votes.withColumn("good_probability", good_probability(*found)).withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= least))
