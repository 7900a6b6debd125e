"""Document quality from the text and from the site it came from.

A logistic classifier on shares of a text gives each document's evidence.
Sites form a hierarchy (a host, then a path on it). Each site's rate of good
documents is estimated from the evidence of all its documents and shrunk
toward its parent's rate, the strongest where a site has few documents; how
strongly is estimated from how much sites differ (empirical Bayes, by the
method of moments). The posterior combines both.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.scratch import written
from kestrel.llm.text_stats import text_counts


def features() -> list[Column]:
    """The classifier's inputs from the counts of a text."""
    def share(part: str, whole: str) -> Column:
        return F.when(count(whole) > 0, count(part) / count(whole)).otherwise(0.0)

    def count(name: str) -> Column:
        return F.col(f"_counts.{name}")

    words = count("n_words")
    return [F.log1p(10 * share("n_symbols", "n_words")), F.log1p(10 * share("n_upper", "word_chars")),
            share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines"),
            F.when(words > 0, (words - count("n_distinct")) / F.sqrt(words) / words).otherwise(0.0),
            F.log1p(share("word_chars", "n_words")), F.log1p(words.cast("double")), (words < 10).cast("double")]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge-penalized logistic regression by Newton's method; the last is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag(np.append(np.full(x.shape[1] - 1, penalty), 1e-6))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge @ weights)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def classify_sites(docs: DataFrame, labels: DataFrame, site_levels: list[str], text: str = "text",
                   carry: tuple[str, ...] = (), training_rows: int = 20_000, keep_from: float = 0.5) -> DataFrame:
    """Quality of every document: ``doc_id``, ``_evidence``, ``_site_rate``, ``_quality``, ``_kept``.

    ``site_levels`` are the columns of the site hierarchy, the coarsest first;
    the columns named in ``carry`` are returned too. ``_evidence`` is the
    classifier's log likelihood ratio, ``_site_rate`` the shrunken rate of
    good documents at the document's own site without the document itself,
    ``_quality`` the posterior probability of being good.

    The classifier is fitted on at most ``training_rows`` labelled documents;
    everything else uses all rows. Null site values are a site of their own,
    a null text is empty, labels with a null are ignored. Without labels of
    both kinds all evidence is 0 and every document is kept.
    """
    if not site_levels:
        raise ValueError("name at least one site column")
    carried = ["doc_id", *[c for c in carry if c != "doc_id"]]
    sites = [f"_site{i}" for i in range(len(site_levels))]
    source = docs.select(*carried, *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(s)
                                     for c, s in zip(site_levels, sites)], F.col(text).alias("_content"))
    table = written(text_counts(source, [*carried, *sites], "_content")
                    .select(*carried, *sites, F.array(*features()).alias("_inputs")), "quality-inputs")

    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("label")))
    sample = (table.join(known, "doc_id").select("_inputs", "label", F.xxhash64("doc_id", "_inputs").alias("draw"))
              .orderBy("draw").limit(training_rows).collect())
    x, y = np.array([r._inputs for r in sample]), np.array([float(r.label) for r in sample])
    if not len(y) or y.min() == y.max():
        return table.select(*carried, F.lit(0.0).alias("_evidence"), F.lit(1.0).alias("_site_rate"),
                            F.lit(1.0).alias("_quality"), F.lit(True).alias("_kept"))
    center, scale = x.mean(0), x.std(0) + 1e-9
    weights = fit_logistic((x - center) / scale, y)
    slopes = weights[:-1] / scale
    bias = weights[-1] - float(center @ slopes) - float(np.log(y.mean() / (1 - y.mean())))
    evidence = sum((F.col("_inputs")[i] * float(w) for i, w in enumerate(slopes)), F.lit(bias))
    prior = float(y.mean())
    scored = table.select(*carried, *sites, evidence.alias("_evidence")).withColumn(
        "_p", 1 / (1 + F.exp(-(F.col("_evidence") + F.lit(float(np.log(prior / (1 - prior))))))))

    # from the coarsest level down: a site's rate is its documents' mean, shrunk toward its parent's rate
    counted = written(scored.groupBy(*sites).agg(F.count("*").alias("_n"), F.sum("_p").alias("_s")), "site-sums")
    overall = counted.agg(F.sum("_s") / F.sum("_n")).first()[0]
    rates, last = None, len(sites) - 1
    for level in range(len(sites)):
        keys = sites[:level + 1]
        own = counted.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
        own = own.withColumn("_parent", F.lit(overall)) if rates is None else own.join(rates, keys[:-1])
        noise = F.col("_parent") * (1 - F.col("_parent"))
        spread, within, count = own.agg(F.avg(F.pow(F.col("_s") / F.col("_n") - F.col("_parent"), 2) - noise / F.col("_n")),
                                        F.avg(noise), F.count("*")).first()
        strength = float(np.clip(within / max(spread or 0.0, 1e-6), 1.0, 1e4)) if count else 1.0
        if level < last:
            rates = own.select(*keys, ((F.col("_s") + strength * F.col("_parent")) / (F.col("_n") + strength)).alias("_parent"))
    joined = scored.join(own, sites)
    rate = (F.col("_s") - F.col("_p") + strength * F.col("_parent")) / (F.col("_n") - 1 + strength)
    quality = 1 / (1 + F.exp(-(F.col("_evidence") + _logit(F.col("_site_rate")))))
    return (joined.withColumn("_site_rate", rate).withColumn("_quality", quality)
            .select(*carried, "_evidence", "_site_rate", "_quality", (F.col("_quality") >= keep_from).alias("_kept")))
