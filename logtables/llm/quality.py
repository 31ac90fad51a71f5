"""Quality rules with risk-controlled thresholds.

Each rule scores a document; a document is rejected when a score passes the rule's cutoff.  Cutoffs
come from labelled documents held out for this: a cutoff counts as safe only if an exact binomial test
shows that it rejects few good documents of its stratum, with the error level corrected for all the
tests made.  Of the safe cutoffs, the one that separates bad from good best is taken.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtables.llm.batches import append_columns, saved

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
#: Scores are kept as steps of this size; the cutoffs tried are the steps below.
STEP = 0.005
CUTOFFS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen: set = set()
    twice = {w for w in windows if w in seen or seen.add(w)}
    covered = done = 0
    for k, window in enumerate(windows):
        if window in twice:
            covered += k + 3 - max(k, done)
            done = k + 3
    return covered


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The five measures of one text, in the order of ``MEASURES``; words end at ASCII white space."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measure_texts(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """``documents`` with the columns of ``MEASURES``, over whole texts; a null text measures zero."""

    def start() -> Callable[..., dict[str, list]]:
        names = [part.split()[0] for part in MEASURES.split(",")]
        return lambda texts: dict(zip(names, map(list, zip(*map(measure, texts), strict=True)), strict=True))

    return append_columns(documents, ["text"], MEASURES, start, keep_text)


def failed_base() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_scores() -> dict[str, Column]:
    """The rules by name; each score is a share, larger being worse."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / chars,
        "repeats": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / words,
    }


def binomial_tail(hits: int, trials: int, rate: float) -> float:
    """The exact chance of at most ``hits`` successes in ``trials`` at ``rate``."""
    if hits >= trials:
        return 1.0
    log_rate, log_rest = math.log(rate), math.log1p(-rate)
    whole = math.lgamma(trials + 1)
    total = 0.0
    for k in range(hits, -1, -1):
        term = math.exp(whole - math.lgamma(k + 1) - math.lgamma(trials - k + 1) + k * log_rate + (trials - k) * log_rest)
        total += term
        if term < total * 1e-17 and k < trials * rate:
            break
    return min(total, 1.0)


def choose_cutoff(good: list[int], bad: list[int], n_good: int, rate: float, level: float) -> int | None:
    """The safe cutoff rejecting most bad documents over good ones; the mildest of equals; None if none helps.

    ``good`` and ``bad`` count the documents beyond each of ``CUTOFFS``.  Cutoffs are tested from the mildest
    on, each at the full ``level``, up to the first that fails: in a fixed order that keeps the chance of any
    false pass within ``level``.
    """
    best, gain = None, 0
    for cutoff, g, b in reversed(list(zip(CUTOFFS, good, bad, strict=True))):
        if binomial_tail(g, n_good, rate) > level:
            break
        if b - g > gain:
            best, gain = cutoff, b - g
    return best


def calibrate(measured: DataFrame, labels: DataFrame, stratum: str, rate: float, error: float) -> list[tuple]:
    """Cutoffs as (stratum, rule, steps), from all labelled documents that pass the base rules.

    With probability ``1 - error`` over the labelled sample, the rules together reject at most ``rate`` of
    the good documents of every stratum: each rule gets an equal share of the rate, each rule and stratum
    an equal share of the error.  The counts are summed in Spark; only their
    few sums per stratum reach the driver.  Contradictory labels of one document count as bad.
    """
    rules = rule_scores()
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    scored = measured.where(~failed_base()).select("doc_id", F.col(stratum).alias("_stratum"), *[s.alias(r) for r, s in rules.items()])
    beyond = [
        F.count_if((F.col("_quality") == q) & (F.col(rule) > cutoff * STEP)).alias(f"{rule}_{q}_{cutoff}")
        for rule in rules
        for q in (0, 1)
        for cutoff in CUTOFFS
    ]
    counts = scored.join(known, "doc_id").groupBy("_stratum").agg(F.count_if(F.col("_quality") == 1).alias("good"), *beyond).collect()
    level = error / (len(rules) * max(1, len(counts)))
    chosen = []
    for row in counts:
        for rule in rules:
            good, bad = ([row[f"{rule}_{q}_{cutoff}"] for cutoff in CUTOFFS] for q in (1, 0))
            if cutoff := choose_cutoff(good, bad, row["good"], rate / len(rules), level):
                chosen.append((row["_stratum"], rule, cutoff))
    return chosen


def judge(measured: DataFrame, cutoffs: list[tuple], stratum: str) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; a stratum without a cutoff for a rule isn't held to it."""
    rejected = F.lit(False)
    for rule, score in rule_scores().items():
        for place, name, cutoff in cutoffs:
            if name == rule:
                rejected = rejected | (F.col(stratum).eqNullSafe(F.lit(place)) & (score > cutoff * STEP))
    return measured.withColumn("base_failed", failed_base()).withColumn("kept", ~failed_base() & ~rejected)


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rate: float = 0.03,
    error: float = 0.05,
    keep_text: bool = True,
) -> DataFrame:
    """``documents`` with ``MEASURES``, ``base_failed`` and ``kept``, saved after measuring.

    Strata are the values of a column with few values, null being one of them.  Without labels only the
    base rules hold.  Null and empty texts fail for being short; repeated rows are judged alike.
    """
    measured = saved(measure_texts(documents, keep_text), "quality-measures")
    return judge(measured, calibrate(measured, labels, stratum, rate, error), stratum)


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's measures and the verdict on it."""
    judged = apply_quality_rules(documents.select("doc_id", "text", "lang"), labels, keep_text=False)
    return judged.select("doc_id", *[part.split()[0] for part in MEASURES.split(",")], "base_failed", "kept")
