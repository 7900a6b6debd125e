"""Vector arithmetic on ``array<double>`` columns.

All measures are Catalyst higher-order functions, evaluated on the
executors next to the data; nothing here runs Python per row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def array_sum(arr) -> Column:
    return F.aggregate(_c(arr), F.lit(0.0), lambda acc, x: acc + x)


def dot(a, b) -> Column:
    return array_sum(F.zip_with(_c(a), _c(b), lambda x, y: x * y))


def manhattan(a, b) -> Column:
    return array_sum(F.zip_with(_c(a), _c(b), lambda x, y: F.abs(x - y)))


def squared_euclidean(a, b) -> Column:
    return array_sum(F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y)))


def euclidean(a, b) -> Column:
    return F.sqrt(squared_euclidean(a, b))


def norm(a) -> Column:
    return F.sqrt(array_sum(F.transform(_c(a), lambda x: x * x)))


def cosine_similarity(a, b, norm_a=None, norm_b=None) -> Column:
    """(a . b) / (|a| |b|) within [-1, 1], exactly 0 when either norm is 0."""
    na = norm(a) if norm_a is None else _c(norm_a)
    nb = norm(b) if norm_b is None else _c(norm_b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot(a, b) / (na * nb))))


def standardize(x, mean, std) -> Column:
    """Element-wise (x_j - mean_j) / std_j against per-row statistics arrays."""
    m, s = _c(mean), _c(std)
    return F.transform(_c(x), lambda v, i: (v - F.element_at(m, i + 1)) / F.element_at(s, i + 1))


def has_null(arr) -> Column:
    return F.exists(_c(arr), lambda x: x.isNull())


def has_non_finite(arr) -> Column:
    return F.exists(_c(arr), lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def is_finite(x) -> Column:
    x = _c(x)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def sigmoid(t) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(t)))


def vector_sum(factor: Column, vec: Column, width: int) -> Column:
    """Aggregate: the sum over rows of ``factor * vec`` as an array of ``width`` numbers.

    Each element has its own sum, so vectors are not exploded into rows.
    Elements that every vector of a group lacks are null.
    """
    return F.array(*[F.sum(factor * F.get(vec, F.lit(i))) for i in range(width)])


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """The vectors of an Arrow table as rows of one array, without an object per row."""
    return pa.concat_arrays([part.flatten() for part in table[column].chunks]).to_numpy(zero_copy_only=False).reshape(len(table), -1)
