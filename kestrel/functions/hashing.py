"""Seeded randomness that does not depend on partitioning.

``rand(seed)`` changes with the number and order of partitions, so every
random choice in this library comes from a hash of the row's identity
instead. The uniform of stream ``s`` for id ``i`` is

    h = integer value of the first 13 hex digits of md5("<seed>:<s>:<i>")
    u = (h + 0.5) / 2**52

which lies strictly inside (0, 1) and is the same on any cluster, for any
partitioning and on every rerun.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_TWO_52 = float(2 ** 52)


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value))


def hash_uniform(stream, id_col, seed=DEFAULT_SEED) -> Column:
    """u(stream, id): a uniform double in (0, 1) from the md5 of seed:stream:id."""
    if not isinstance(id_col, Column):
        id_col = F.col(id_col)
    text = F.concat_ws(":", _as_col(seed), _as_col(stream), id_col.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def hash_normal(stream, id_col, seed=DEFAULT_SEED) -> Column:
    """A standard normal draw by Box-Muller from two hash uniforms."""
    s = _as_col(stream)
    u1 = hash_uniform(F.concat(s, F.lit("#r")), id_col, seed)
    u2 = hash_uniform(F.concat(s, F.lit("#t")), id_col, seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def py_hash_uniform(stream: str, ident: int, seed=DEFAULT_SEED) -> float:
    """The same uniform computed in plain Python (for small driver-side draws)."""
    digest = hashlib.md5(f"{seed}:{stream}:{ident}".encode()).hexdigest()
    return (int(digest[:13], 16) + 0.5) / _TWO_52


def xxhash64_of(number: int, ids: np.ndarray) -> np.ndarray:
    """``F.xxhash64`` of an int and each long of ``ids``, for arrays inside a task."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                                 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, by: int) -> np.ndarray:
        return (x << np.uint64(by)) | (x >> np.uint64(64 - by))

    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(33))) * p2
        x = (x ^ (x >> np.uint64(29))) * p3
        return x ^ (x >> np.uint64(32))

    seed = np.array([42], np.uint64) + p5 + np.uint64(4)
    seed = mixed(turned(seed ^ (np.array([number], np.uint64) * p1), 23) * p2 + p3)
    hashed = (seed + p5 + np.uint64(8)) ^ (turned(ids.astype(np.uint64) * p2, 31) * p1)
    return mixed(turned(hashed, 27) * p1 + p4).view(np.int64)
