"""Fixed-epoch gradient descent for linear, ridge, lasso and logistic models.

All models work on standardized features ``z`` and start from zero. One
update per epoch uses the whole training set (batch mode):

    theta <- theta - lr * (g / n + lambda * theta)

for every weight and the bias alike, where ``g`` is the gradient summed
over the rows. Ridge adds ``lambda * w`` to the weight gradient and lasso
``lambda * sign(w)``, on top of that shared decay.

Least squares needs no pass per epoch: with the sums ZᵀZ, Zᵀy, Σz, Σy, Σy²
and n of a dataset (one aggregate, see ``regression_moments``), every
epoch's gradient and loss follow on the driver from O(d²) numbers. The
logistic gradient is not linear in the data, so it takes one aggregate per
epoch; that aggregate serves every logistic model at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.vectors import dot, sigmoid, vector_sum
from kestrel.operators.stats import pair_moments

PROBABILITY_CLIP = 1e-15
# A model whose training set has at most this many feature values (rows x
# width) is trained inside one task; larger ones by one aggregate per epoch.
LOCAL_FIT_VALUES = 4_000_000


@dataclass
class Settings:
    """Training settings of one linear model."""
    kind: str            # linear, ridge, lasso or logistic
    lr: float = 0.01
    lam: float = 0.0
    epochs: int = 100
    width: int = 0       # number of features d


@dataclass
class Fit:
    """A fitted linear model: weights in standardized space and its loss history."""
    weights: np.ndarray
    bias: float
    diverged: bool
    losses: list = field(default_factory=list)


@dataclass
class Moments:
    gram: np.ndarray     # ZᵀZ
    z_sum: np.ndarray    # Σ z
    zy: np.ndarray       # Σ z (y - shift)
    y_sum: float         # Σ (y - shift)
    yy: float            # Σ (y - shift)²
    n: float
    shift: float         # the label mean, subtracted for numerical stability


def regression_moments(rows: DataFrame, shifts: dict, key: str = "dataset_id") -> dict:
    """Least-squares sums per key from one aggregate over ``rows`` (key, z, label).

    ``shifts`` maps each key to its label mean; the label is centred before
    squaring so that the losses keep their precision.
    """
    shift_map = F.create_map(*[x for k, v in shifts.items() for x in (F.lit(k), F.lit(float(v)))])
    y = F.col("label") - F.coalesce(F.element_at(shift_map, F.col(key)), F.lit(0.0))
    aug = rows.select(key, F.concat(F.col("z"), F.array(y, F.lit(1.0))).alias("v"))
    out: dict = {}
    for r in pair_moments(aug, key).collect():
        out.setdefault(r[key], []).append((r["i"], r["j"], r["s"]))
    moments = {}
    for k, cells in out.items():
        size = 1 + max(j for _, j, _ in cells)
        m = np.zeros((size, size))
        for i, j, s in cells:
            m[i, j] = m[j, i] = s
        d = size - 2
        moments[k] = Moments(gram=m[:d, :d], z_sum=m[:d, d + 1], zy=m[:d, d],
                             y_sum=m[d, d + 1], yy=m[d, d], n=m[d + 1, d + 1],
                             shift=float(shifts.get(k, 0.0)))
    return moments


def _finite(*values) -> bool:
    return all(np.all(np.isfinite(v)) for v in values)


def batch_regression(mo: Moments, s: Settings) -> Fit:
    """Run every epoch of batch least squares from the moments."""
    d = mo.gram.shape[0]
    w = np.zeros(d)
    b = 0.0
    n = mo.n
    losses = []
    diverged = False
    with np.errstate(all="ignore"):
        for _ in range(int(s.epochs)):
            bc = b - mo.shift  # bias against the centred label
            g_w = mo.gram @ w + bc * mo.z_sum - mo.zy
            g_b = float(mo.z_sum @ w) + n * bc - mo.y_sum
            if s.kind == "ridge":
                g_w = g_w + s.lam * w
            elif s.kind == "lasso":
                g_w = g_w + s.lam * np.sign(w)
            w = w - s.lr * (g_w / n + s.lam * w)
            b = b - s.lr * (g_b / n + s.lam * b)
            bc = b - mo.shift
            sse = (float(w @ mo.gram @ w) + 2.0 * bc * float(mo.z_sum @ w)
                   - 2.0 * float(w @ mo.zy) + n * bc * bc - 2.0 * bc * mo.y_sum + mo.yy)
            mse = max(sse, 0.0) / n
            if s.kind == "lasso":
                loss = mse + s.lam / n * float(np.abs(w).sum())
            else:
                loss = mse + s.lam / (2.0 * n) * float(w @ w)
            if not _finite(w, b):
                diverged = True
            losses.append(float(loss) if np.isfinite(loss) else None)
    return Fit(weights=w, bias=float(b), diverged=diverged, losses=losses)


def weight_map(fits: dict) -> Column:
    """A literal map from model id to [w0, ..., w{d-1}, bias]."""
    pairs = []
    for k, f in fits.items():
        pairs.extend([F.lit(k), F.lit([float(x) for x in f.weights] + [float(f.bias)])])
    return F.create_map(*pairs)


def margin(z: Column, wb: Column) -> Column:
    """w.z + b where ``wb`` = [w0, ..., w{d-1}, b]."""
    return dot(z, F.slice(wb, 1, F.size(wb) - 1)) + F.element_at(wb, -1)


def logistic_batch(rows: DataFrame, settings: dict, key: str = "model_id") -> dict:
    """Batch logistic regression for every model in ``settings`` at once.

    ``rows`` holds (key, z, label), one copy of a training row per model that
    trains on it; it should be persisted by the caller. Each pass computes
    the gradient at the current weights of all still-running models, plus
    their loss, so the loss after epoch e comes from pass e + 1.
    """
    fits = {k: Fit(weights=np.zeros(s.width), bias=0.0, diverged=False) for k, s in settings.items()}
    counts = {r[key]: r["n"] for r in rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).collect()}
    max_epochs = max((int(s.epochs) for s in settings.values()), default=0)
    for epoch in range(max_epochs + 1):
        active = {k: f for k, f in fits.items()
                  if k in counts and not f.diverged and epoch <= int(settings[k].epochs)}
        if not active:
            break
        weights = rows.sparkSession.createDataFrame(
            [(k, [float(x) for x in f.weights] + [float(f.bias)]) for k, f in active.items()],
            [key, "wb"])
        width = max(settings[k].width for k in active)
        sums = {r[key]: r for r in _logistic_pass(rows, weights, key, width).collect()}
        with np.errstate(all="ignore"):
            for k, f in active.items():
                s = settings[k]
                n = float(counts[k])
                g = sums[k]
                if epoch > 0:
                    loss = g["ce"] / n + s.lam / (2.0 * n) * float(f.weights @ f.weights)
                    f.losses.append(float(loss) if np.isfinite(loss) else None)
                if epoch == int(s.epochs):
                    continue
                g_w = np.array(g["g_w"][:s.width], dtype=float)
                f.weights = f.weights - s.lr * (g_w / n + s.lam * f.weights)
                f.bias = float(f.bias - s.lr * (g["g_b"] / n + s.lam * f.bias))
                if not _finite(f.weights, f.bias):
                    f.diverged = True
    for k in counts.keys() & fits.keys():  # a diverged model has no loss in its remaining epochs
        fits[k].losses += [None] * (int(settings[k].epochs) - len(fits[k].losses))
    return fits


def _logistic_pass(rows: DataFrame, weights: DataFrame, key: str, width: int) -> DataFrame:
    """Summed gradient terms and cross-entropy per model at the given weights.

    ``weights`` has one row per model (bounded by the model catalogue), so
    it is broadcast; the pass is a narrow projection plus a partial
    aggregate with one row per model.
    """
    y = F.col("label")
    scored = (rows.join(F.broadcast(weights), key)
              .withColumn("p", sigmoid(margin(F.col("z"), F.col("wb"))))
              .withColumn("pc", F.when(F.col("p") == 0.0, F.lit(PROBABILITY_CLIP))
                          .when(F.col("p") == 1.0, F.lit(1.0 - PROBABILITY_CLIP))
                          .otherwise(F.col("p")))
              .withColumn("e", F.col("p") - y)
              .withColumn("ce", -(y * F.log("pc") + (F.lit(1.0) - y) * F.log(F.lit(1.0) - F.col("pc")))))
    return scored.groupBy(key).agg(vector_sum(F.col("e"), F.col("z"), width).alias("g_w"),
                                   F.sum("e").alias("g_b"), F.sum("ce").alias("ce"))


def weight_rows(fits: dict) -> list:
    """(model_id, term, weight, diverged) rows; a diverged model's weights are null."""
    out = []
    for k, f in fits.items():
        d = len(f.weights)
        vals = [None] * (d + 1) if f.diverged else [float(x) for x in f.weights] + [float(f.bias)]
        out.append((k, "bias", vals[d], f.diverged))
        out.extend((k, f"w{j}", vals[j], f.diverged) for j in range(d))
    return out


def loss_rows(fits: dict) -> list:
    return [(k, e + 1, loss) for k, f in fits.items() for e, loss in enumerate(f.losses)]


def logistic_numpy(z: np.ndarray, y: np.ndarray, s: Settings) -> Fit:
    """Batch logistic regression on an in-memory block (same updates as ``logistic_batch``)."""
    n, d = z.shape
    w = np.zeros(d)
    b = 0.0
    fit = Fit(weights=w, bias=b, diverged=False)
    with np.errstate(all="ignore"):
        for _ in range(int(s.epochs)):
            e = 1.0 / (1.0 + np.exp(-(z @ w + b))) - y
            w = w - s.lr * ((z.T @ e) / n + s.lam * w)
            b = b - s.lr * (float(e.sum()) / n + s.lam * b)
            if not _finite(w, b):
                fit.diverged = True
            p = 1.0 / (1.0 + np.exp(-(z @ w + b)))
            pc = np.where(p == 0.0, PROBABILITY_CLIP, np.where(p == 1.0, 1.0 - PROBABILITY_CLIP, p))
            ce = -(y * np.log(pc) + (1.0 - y) * np.log(1.0 - pc))
            loss = float(ce.sum()) / n + s.lam / (2.0 * n) * float(w @ w)
            fit.losses.append(loss if np.isfinite(loss) else None)
    fit.weights, fit.bias = w, float(b)
    return fit


FIT_SCHEMA = ("model_id bigint, weights array<double>, bias double, diverged boolean, "
              "losses array<double>")


def local_fits(rows: DataFrame, settings: dict, trainer, key: str = "model_id") -> dict:
    """Train each model of ``settings`` inside one task with ``trainer(z, y, settings)``.

    Only for models whose size was checked against ``LOCAL_FIT_VALUES``; the
    models are spread over tasks, and each task sorts its rows by row_id so
    the result does not depend on partitioning.
    """
    import pandas as pd

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("row_id")
        k = int(pdf[key].iloc[0])
        z = np.vstack(pdf["z"].to_numpy()) if len(pdf) else np.zeros((0, settings[k].width))
        f = trainer(z.astype(float), pdf["label"].to_numpy(dtype=float), settings[k])
        return pd.DataFrame({"model_id": [k], "weights": [[float(x) for x in f.weights]],
                             "bias": [float(f.bias)], "diverged": [bool(f.diverged)],
                             "losses": [[None if v is None else float(v) for v in f.losses]]})

    out = (rows.filter(F.col(key).isin(list(settings)))
           .select(key, "row_id", "z", "label")
           .groupBy(key).applyInPandas(fit_group, FIT_SCHEMA).collect())
    return {r["model_id"]: Fit(weights=np.array(r["weights"], dtype=float), bias=r["bias"],
                               diverged=r["diverged"], losses=list(r["losses"])) for r in out}


def fit_by_size(rows: DataFrame, settings: dict, local_trainer, distributed, key: str = "model_id"
                ) -> dict:
    """Fit small models locally (size-checked) and the rest with ``distributed``."""
    counts = {r[key]: r["n"] for r in
              rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).collect()}
    small = {k: s for k, s in settings.items()
             if k in counts and counts[k] * max(1, s.width) <= LOCAL_FIT_VALUES}
    large = {k: s for k, s in settings.items() if k in counts and k not in small}
    fits = {}
    if small:
        fits.update(local_fits(rows, small, local_trainer, key))
    if large:
        fits.update(distributed(rows.filter(F.col(key).isin(list(large))), large))
    return fits
