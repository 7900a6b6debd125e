"""Search for short test items inside long documents.

An item is found when at least ``threshold`` of its distinct word shingles
occur in a document. MinHash finds candidates, an exact count confirms them.
MinHash compares well only sets of similar size, so items are partitioned by
size, and each document is looked at in overlapping windows of about twice the
size of a partition's items: two neighbouring segments, whose minima are the
smaller of the segments' minima. A document that holds an item then agrees
with it in about a fifth or more of the hash functions in some window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.scratch import small_batches
from kestrel.llm.words import WordBlock, mix, shingles, shingles_in_order, word_blocks

HASHES = 64
ITEM_BLOCK_BYTES = 8 << 20  # text of the items that one pass over the documents looks for


class ItemIndex:
    """Shingle sets of items and their minima, by size partition."""

    def __init__(self, ids: list, texts: list[str | None], width: int, threshold: float):
        self.width, self.threshold = width, threshold
        self.factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
        self.ids, self.sets = [], []
        row = 0
        for block in word_blocks(pa.array(texts, pa.string()), fold_case=True):
            keys, at = shingles(block, width)
            for i in range(block.n_texts):
                if at[i + 1] > at[i]:
                    self.ids.append(ids[row])
                    self.sets.append(keys[at[i]:at[i + 1]])
                row += 1
        self.partitions: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes = np.array([1 << int(len(s) - 1).bit_length() for s in self.sets])
        for size in np.unique(sizes):
            members = np.flatnonzero(sizes == size)
            minima = np.array([(self.sets[i][:, None] * self.factors).min(0) for i in members])
            order = np.argsort(minima, axis=0)
            self.partitions[int(size)] = members[order], np.take_along_axis(minima, order, 0)

    def find(self, block: WordBlock) -> list[tuple[int, int, int, int]]:
        """Text, item, shared shingles and the item's shingles, for every item found in a text."""
        keys, owner = shingles_in_order(block, self.width)
        if not len(keys) or not self.sets:
            return []
        text_at = np.searchsorted(owner, np.arange(block.n_texts + 1))
        place = np.arange(len(keys)) - text_at[owner]
        segments = {size: np.flatnonzero(place % size == 0) for size in self.partitions}
        candidates = []
        for h, factor in enumerate(self.factors):
            values = keys * factor
            for size, (members, minima) in self.partitions.items():
                at = segments[size]
                low = np.minimum.reduceat(values, at)
                text = owner[at]
                pair = np.flatnonzero(text[1:] == text[:-1])
                low[pair] = np.minimum(low[pair], low[pair + 1])
                left = np.searchsorted(minima[:, h], low)
                hits = np.flatnonzero(minima[np.minimum(left, len(minima) - 1), h] == low)
                while len(hits):  # items may share a minimum
                    candidates.append(text[hits] * len(self.sets) + members[left[hits], h])
                    left[hits] += 1
                    hits = hits[left[hits] < len(minima)]
                    hits = hits[minima[left[hits], h] == low[hits]]
        found = []
        for pair in np.unique(np.concatenate(candidates)) if candidates else []:
            text, item = divmod(int(pair), len(self.sets))
            wanted = self.sets[item]
            shared = int(np.isin(wanted, keys[text_at[text]:text_at[text + 1]]).sum())
            if shared >= self.threshold * len(wanted):
                found.append((text + block.first_text, item, shared, len(wanted)))
        return found


def with_contained_items(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                         width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Every document with ``_items``: the items it contains, each with its exact containment.

    ``_items`` is an array of ``item_id``, ``shared`` and ``size`` (distinct
    shingles). A-Z are compared as a-z. An item of fewer than ``width`` words
    is one shingle and matches only a document that is just those words;
    items without words match nothing. Null texts contain nothing, and the
    array is empty where nothing is found. All columns of
    ``docs`` are kept, but one called ``_items`` is replaced.

    Items are sent to the tasks in blocks of about ITEM_BLOCK_BYTES of text,
    with one pass over the documents for each block.
    """
    small_batches(docs.sparkSession)
    wanted = items.select(F.col(item_id).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    total = wanted.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-total // ITEM_BLOCK_BYTES)
    found_type = "array<struct<item_id:bigint,shared:bigint,size:bigint>>"
    result = docs.drop("_items").withColumn("_items", F.array().cast(found_type))
    for number in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).distinct().collect()
        result = _search(result, [r.id for r in part], [r.text for r in part], text, width, threshold)
    return result


def _search(docs: DataFrame, ids: list, texts: list, text: str, width: int, threshold: float) -> DataFrame:
    names = docs.columns
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("shared", pa.int64()), ("size", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(ids, texts, width, threshold)
        for batch in batches:
            known = batch.column(names.index("_items")).to_pylist()
            for block in word_blocks(batch.column(names.index(text)), fold_case=True):
                for row, item, shared, size in index.find(block):
                    known[row] = known[row] + [{"item_id": index.ids[item], "shared": shared, "size": size}]
            columns = [c for n, c in zip(names, batch.columns) if n != "_items"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(known, kind)], names=names)

    return docs.mapInArrow(search, docs.schema)
