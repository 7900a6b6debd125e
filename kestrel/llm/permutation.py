"""Reproducible shuffling of row numbers with a keyed Feistel permutation.

A Feistel network permutes the integers below a power of two. Cycle walking
applies it again to every value that falls outside ``size``, which leaves a
permutation of exactly ``0 .. size - 1``. Any position can be computed, in
both directions, without a table of the shuffled order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.scratch import written
from kestrel.llm.words import mix

ROUNDS = 6  # even, so that both halves end with the widths they began with


def _round_keys(seed: int) -> np.ndarray:
    return mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
               + np.uint64(seed % 2**64))


def _network(values: np.ndarray, bits: int, keys: np.ndarray, backwards: bool) -> np.ndarray:
    low, high = bits - bits // 2, bits // 2
    masks = [np.uint64(2**high - 1), np.uint64(2**low - 1)]
    left, right = values >> np.uint64(low), values & masks[1]
    for turn in (reversed(range(ROUNDS)) if backwards else range(ROUNDS)):
        mask = masks[turn % 2]
        if backwards:
            left, right = right ^ (mix(left + keys[turn]) & mask), left
        else:
            left, right = right, left ^ (mix(right + keys[turn]) & mask)
    return (left << np.uint64(low)) | right


def permute(values: np.ndarray, size: int, seed: int = 0, backwards: bool = False) -> np.ndarray:
    """The shuffled position of each value below ``size``, or with ``backwards`` the value at a position."""
    keys = _round_keys(seed)
    bits = max(2, int(size - 1).bit_length())
    result = _network(np.asarray(values).astype(np.uint64), bits, keys, backwards)
    outside = np.flatnonzero(result >= size)
    while len(outside):
        result[outside] = _network(result[outside], bits, keys, backwards)
        outside = outside[result[outside] >= size]
    return result.astype(np.int64)


def numbered(table: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Number the rows of a table gaplessly in its written order.

    ``table`` carries a ``monotonically_increasing_id`` in ``column``, taken
    when it was written: the task in the upper bits, the row within the task
    in the lower 33. One count per task gives each task's offset.
    """
    task, place = F.shiftrightunsigned(column, 33), F.col(column).bitwiseAND(2**33 - 1)
    counts = sorted(table.groupBy(task.alias("task")).count().collect())
    offsets, total = [], 0
    for number, rows in counts:  # one entry per write task
        offsets.append((number, total))
        total += rows
    starts = table.sparkSession.createDataFrame(offsets, "_task long, _offset long")
    joined = table.withColumn("_task", task).join(F.broadcast(starts), "_task")
    return joined.withColumn(column, F.col("_offset") + place).drop("_task", "_offset"), total


def slots(size: int, seed: int):
    """A column function from row numbers to their shuffled positions."""
    @F.pandas_udf("long")
    def shuffled(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, seed))
    return shuffled


def shuffled_shards(rows: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows into shards of equal row counts in a reproducible random order.

    Rows are numbered in the order of ``order_by`` (nulls first) and the
    number is permuted: position p goes to shard ``p % shards``, slot
    ``p // shards``. The result does not depend on files, partitions or
    cluster size, and ``permute(..., backwards=True)`` finds the row of any
    slot. Rows that are equal in ``order_by`` take their places in any order,
    so name enough columns to tell rows apart. An empty table gives no rows.

    Only columns that the caller selected travel: select keys, not texts.
    Adds ``shard`` and ``slot``, which replace columns of those names.
    """
    kept = rows.drop("shard", "slot", "_row")
    once = written(kept.withColumn("_row", F.monotonically_increasing_id()), "shard-keys")
    ordered = once.repartitionByRange(*order_by, "_row").sortWithinPartitions(*order_by, "_row")
    table, total = numbered(written(ordered.withColumn("_row", F.monotonically_increasing_id()), "shard-order"), "_row")
    position = slots(max(total, 1), seed)(F.col("_row"))
    return (table.withColumn("_row", position)
            .withColumn("shard", (F.col("_row") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_row") / shards).cast("long")).drop("_row"))
