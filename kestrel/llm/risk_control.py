"""Quality rules whose cutoffs keep the false rejection of good documents small.

Each rule rejects a document when one share of its text is too high. The
rules share one fixed sequence of cutoffs, tried from the most lenient on with
labelled good documents of every stratum: a cutoff is accepted while an exact
binomial test shows that all rules together reject less than ``risk`` of good
documents. Testing in that fixed order needs no correction between cutoffs; the
error level is shared by all tests, one for each stratum and one for all strata
pooled, so that all bounds hold together.

A stratum with too few good documents for any proof takes the cutoff proven on
the good documents of all strata pooled. That guarantee is weaker: documents
rejected by it are less than ``risk`` of all good documents, not of those in
such a stratum. With those that the other strata reject, less than twice
``risk`` of all good documents are lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kestrel.llm.scratch import written
from kestrel.llm.text_stats import text_counts

#: The shares that the rules look at, from the counts of a text.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_case_share": ("n_upper", "word_chars"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
}
LEVELS = 50  # cutoffs of the rules: 1, 0.98, ... 0.02


def rejects_less_than(risk: float, rejected: int, total: int, error: float) -> bool:
    """Exact binomial test: is the true rejection rate below ``risk``, at this error level?"""
    if not total or rejected >= total:
        return False
    steps = np.arange(1, rejected + 1)
    logs = np.cumsum(np.log((total - steps + 1) / steps) + np.log(risk / (1 - risk)))
    start = total * np.log1p(-risk)
    return float(np.exp(start + np.append(0.0, logs)).sum()) <= error


def strictest_cutoff(rejected: list[int], total: int, risk: float, error: float) -> int | None:
    """The last accepted cutoff of a list that runs from lenient to strict; None if none is."""
    accepted = None
    for level, count in enumerate(rejected):
        if not rejects_less_than(risk, count, total, error):
            break
        accepted = level
    return accepted


def base_failure(n_words: Column, n_repeat_words: Column) -> Column:
    """Very short texts and texts that mostly repeat themselves fail in any case."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", text: str = "text",
                        risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); rows with a null in
    either are ignored, and a document with both labels counts as not good.
    A stratum with too few good documents to prove any cutoff has the one
    proven on all strata pooled, if there is one. A null stratum is a stratum of its own, a null text
    is empty and fails, an empty table gives no rows.
    """
    counts = written(text_counts(docs.select("doc_id", F.col(stratum).cast("string").alias("_stratum"), text),
                                 ["doc_id", "_stratum"], text), "text-counts")
    counts = counts.select("doc_id", F.coalesce("_stratum", F.lit("")).alias("_stratum"), "_counts.*")
    levels = [F.when(F.col(b) > 0, F.least(F.lit(1.0), F.col(a) / F.col(b))).otherwise(0.0).alias(rule)
              for rule, (a, b) in RULES.items()]
    measured = counts.select("*", *levels, base_failure(F.col("n_words"), F.col("n_repeat_words")).alias("base_failed"))

    good = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
            .agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id"))
    held = measured.where(~F.col("base_failed")).join(good, "doc_id", "left_semi")
    highest = F.greatest(*RULES)
    over = [F.sum((highest > 1 - (i + 1) / LEVELS).cast("long")).alias(f"over_{i}") for i in range(LEVELS - 1)]
    tallies = held.groupBy("_stratum").agg(F.count("*").alias("good"), *over).collect()  # one row per stratum

    def exceeds(rows: list[Row], error: float) -> Column:
        """Whether a document is over the strictest cutoff that these strata's good documents prove."""
        level = strictest_cutoff([sum(row[f"over_{i}"] for row in rows) for i in range(LEVELS - 1)],
                                 sum(row["good"] for row in rows), risk, error)
        return F.lit(False) if level is None else highest > 1 - (level + 1) / LEVELS

    error /= len(tallies) + 1
    rejected = exceeds(tallies, error)
    for row in tallies:
        if rejects_less_than(risk, 0, row["good"], error):  # enough for a proof of its own
            rejected = F.when(F.col("_stratum") == row["_stratum"], exceeds([row], error)).otherwise(rejected)
    return measured.withColumn("kept", ~(F.col("base_failed") | rejected)).drop("_stratum")
