"""Writing a corpus as binary shards in training order.

Documents become one stream of token ids, cut into sequences of equal length.
A keyed Feistel permutation gives every sequence a global slot; slots are cut
into ranges, and each range is written as one shard of fixed-stride records.
A reader finds slot s in shard ``s // per_shard`` at byte
``(s % per_shard) * stride``, so training reads files from front to back and
resumes from a step number alone.

A record is the sequence's ids as little-endian unsigned integers (16 bits
where the vocabulary allows it, else 32) and one closing newline byte. Spark's
own file writer makes the shards, so they can lie in any store that Spark
writes to, and a repeated task never leaves half a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.permutation import numbered, slots
from kestrel.llm.scratch import small_batches, written
from kestrel.llm.tokens import encoder


def stride(length: int, id_bytes: int = 2) -> int:
    """Bytes of one record."""
    return length * id_bytes + 1


def sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int, id_bytes: int) -> DataFrame:
    """Token sequences of exactly ``length`` ids with the documents they hold.

    The documents of a read task follow each other, each closed by ``end_id``;
    the task's last sequence is filled up with ``end_id``.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    kind = {2: "<u2", 4: "<u4"}[id_bytes]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        ids, owners, held = [], [], 0

        def full(final: bool) -> Iterator[pa.RecordBatch]:
            nonlocal ids, owners, held
            stream = np.concatenate(ids)
            n = -(-held // length) if final else held // length
            ends = np.cumsum([len(x) for x in ids])
            rows, counts, members = [], [], []
            for i in range(n):
                part = stream[i * length:(i + 1) * length]
                counts.append(len(part))
                rows.append(np.pad(part, (0, length - len(part)), constant_values=end_id).tobytes())
                first, last = np.searchsorted(ends, [i * length, i * length + len(part) - 1], "right")
                members.append(owners[first:last + 1])
            if n:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.binary()), pa.array(counts, pa.int64()), pa.array(members, pa.list_(pa.int64()))],
                    names=["tokens", "n_tokens", "doc_ids"])
            rest = stream[n * length:]
            ids, owners, held = ([rest], owners[-1:], len(rest)) if len(rest) else ([], [], 0)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(np.append(encode(text.as_py() or ""), end_id).astype(kind))
                owners.append(doc)
                held += len(ids[-1])
                if held >= 1024 * length:
                    yield from full(False)
        if held:
            yield from full(True)

    return source.mapInArrow(cut, "tokens binary, n_tokens long, doc_ids array<long>")


def write_training_order(docs: DataFrame, tokenizer: str, folder: str, length: int = 1024,
                         per_shard: int = 4096, end_id: int = 2, id_bytes: int = 2, seed: int = 0) -> DataFrame:
    """Write all documents as shards below ``folder`` and return the index of slots.

    The index has one row per sequence: ``slot``, ``shard``, ``byte_offset``,
    ``n_tokens`` (without filling), ``doc_ids`` (in order; null ids stay null)
    and ``ids_crc32`` of the record's ids. Null texts count as empty. An empty
    table writes no shard and gives no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    made = sequences(docs, tokenizer, length, end_id, id_bytes)
    stored = written(made.withColumn("ids_crc32", F.crc32("tokens")).withColumn("slot", F.monotonically_increasing_id()), "sequences")
    table, total = numbered(stored, "slot")
    placed = (table.withColumn("slot", slots(max(total, 1), seed)(F.col("slot")))
              .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
              .withColumn("byte_offset", (F.col("slot") % per_shard) * stride(length, id_bytes)))
    if total:
        shards = placed.select("slot", "shard", "tokens").repartitionById(-(-total // per_shard), F.col("shard"))
        (shards.sortWithinPartitions("slot").select(F.col("tokens").cast("string").alias("value"))
         .write.option("compression", "none").text(folder))
    return placed.select("slot", "shard", "byte_offset", "n_tokens", "doc_ids", "ids_crc32")


def read_slots(spark: SparkSession, folder: str, first: int, count: int, length: int = 1024,
               per_shard: int = 4096, id_bytes: int = 2) -> DataFrame:
    """The sequences of ``count`` slots from ``first`` on, as ``slot`` and ``tokens``.

    Opens only the shards that hold them. Shard n is the file ``part-n``.
    """
    size, last = stride(length, id_bytes), first + count
    shard = F.regexp_extract(F.col("path"), r"part-(\d+)-[^/]*$", 1).cast("long")
    names = "{" + ",".join(f"part-{n:05d}-*" for n in range(first // per_shard, (last - 1) // per_shard + 1)) + "}"
    files = spark.read.format("binaryFile").option("pathGlobFilter", names).load(folder)
    rows = files.select(shard.alias("shard"), "content", F.explode(F.sequence(
        F.lit(0), (F.col("length") / size).cast("int") - 1)).alias("place"))
    found = rows.select((F.col("shard") * per_shard + F.col("place")).alias("slot"),
                        F.substring("content", F.col("place") * size + 1, F.lit(size - 1)).alias("tokens"))
    return found.where(F.col("slot").between(first, last - 1))
