"""Packing tokenized documents into training sequences of bounded length.

Bounded-space online best-fit: each piece goes to the open sequence with the
least free space that still holds it. The open sequences are indexed by a bit
set over free space, so the best fit is one shift and one lowest-bit lookup.
When too many are open, the fullest one closes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from kestrel.llm.scratch import small_batches
from kestrel.llm.tokens import encoder


class BestFit:
    """Open sequences of one task. ``place`` returns a sequence number and an offset in it."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_bits = 0
        self.n_open = self.n_made = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.n_made
            self.n_made += 1
        left = free - length
        if left:
            if self.n_open == self.open_limit:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - free


def pieces(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full but, where needed, the first."""
    first = n_tokens % capacity
    starts = [*([0] if first else []), *range(first, n_tokens, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n_tokens])]


def pack_documents(docs: DataFrame, tokenizer: str, keys: list[str], text: str = "text",
                   capacity: int = 1024, end_id: int = 2, open_sequences: int = 4096) -> DataFrame:
    """Tokenize every document, cut the long ones and pack all pieces.

    A document is its token ids and then ``end_id``. Returns one row per piece
    with the ``keys`` columns of its document, ``piece`` (from 0), ``start``
    (ids of the document before it), ``length``, ``tokens`` (its ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``.

    Packing runs where the texts are read, without a shuffle, and one
    sequence never spans two tasks. Within an Arrow batch longer pieces are
    placed first. A null text is an empty document of just ``end_id``; null
    and repeated keys are carried as they are; an empty table gives no rows.
    ``docs`` must repeat its row order when a task is run again, as a table
    read from files does.
    """
    small_batches(docs.sparkSession)
    source = docs.select(*[F.col(k) for k in keys], F.col(text).cast("string").alias("_text"))
    made = [StructField(n, LongType()) for n in ("piece", "start", "length")]
    made += [StructField("tokens", BinaryType()), StructField("sequence_id", LongType()), StructField("offset", LongType())]
    schema = StructType([*source.schema.fields[:-1], *made])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins = encoder(tokenizer), BestFit(capacity, open_sequences)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for row, value in enumerate(batch.column(len(keys))):
                ids = np.append(encode(value.as_py() or ""), end_id).astype("<u4")
                rows += [(row, i, start, size, ids[start:start + size].tobytes())
                         for i, (start, size) in enumerate(pieces(len(ids), capacity))]
            order = sorted(range(len(rows)), key=lambda r: -rows[r][3])
            placed: list = [None] * len(rows)
            for r in order:
                placed[r] = bins.place(rows[r][3])
            index, *columns = zip(*rows) if rows else ([], [], [], [], [])
            sequence, offset = zip(*placed) if placed else ([], [])
            columns += [[base + s for s in sequence], offset]
            carried = batch.take(pa.array(index, pa.int64()))
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays(
                [*carried.columns[:len(keys)], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=schema.names)

    return source.mapInArrow(pack, schema)
