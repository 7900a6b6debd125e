"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pieces by the vocabulary's pattern, and each piece is
merged pair by pair, lowest merge rank first, leftmost first among equals. The
tokens form a linked list. Pairs wait in a queue with one bucket of list
positions per merge rank; a bitmap with a bit per bucket, and one with a bit per
word of the first, give the lowest rank that waits by finding first set bits. A
merge changes its neighbours' pairs, so their old entries go stale; they are
left in the queue and skipped when they come up. The work therefore grows with
the length of a piece, not with its square, which matters where a text has very
long runs without a split.

Pieces do not influence each other, so all new pieces of some texts lie in one
list and go through the queue together, and a piece that was met before keeps
its tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from kestrel.llm.scratch import small_batches

#: Contractions, letters, numbers and other characters, each with a space before it, then white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
WORD = 8  # a bitmap word has 2**WORD bits
BOUNDARY = b"\xff"  # stands between pieces; never occurs in UTF-8
REMEMBERED = 1_000_000  # pieces whose tokens a task keeps
LONG_PIECE = 64  # longer pieces rarely come back and are not kept
BLOCK = 4 << 20  # characters of the texts that are encoded together; a longer text goes alone


class RankQueue:
    """List positions in one bucket per merge rank; the lowest rank comes first."""

    def __init__(self, ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.words = [0] * ((ranks >> WORD) + 1)  # a bit for every bucket that holds something
        self.top = 0  # a bit for every word that is not zero

    def add(self, rank: int, positions: list[int]) -> None:
        if not self.buckets[rank]:
            self.words[rank >> WORD] |= 1 << (rank & (1 << WORD) - 1)
            self.top |= 1 << (rank >> WORD)
        self.buckets[rank] += positions

    def take(self) -> tuple[int, list[int]]:
        """The lowest rank that waits, and its positions from left to right."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = (word << WORD) + (bits & -bits).bit_length() - 1
        self.words[word] = bits & bits - 1
        if not self.words[word]:
            self.top &= self.top - 1
        positions, self.buckets[rank] = self.buckets[rank], []
        positions.sort()
        return rank, positions


class BytePairs:
    """Encoder and decoder for one vocabulary of token bytes and merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.pairs = {token: rank for token, rank in ranks.items() if len(token) > 1 and BOUNDARY not in token}
        self.first_pairs = np.full(1 << 16, -1, np.int32)  # rank of every two bytes
        for token, rank in self.pairs.items():
            if len(token) == 2:
                self.first_pairs[int.from_bytes(token)] = rank
        self.queue = RankQueue(max(ranks.values()) + 1)  # empty after every merge
        self.known: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece. A piece that is itself a token stays whole."""
        ranks, rank_of, queue = self.ranks, self.pairs.get, self.queue
        line = BOUNDARY.join([b"", *[b"" if piece in ranks else piece for piece in pieces], b"", b""])
        codes = np.frombuffer(line, np.uint8).astype(np.uint16)
        first = self.first_pairs[codes[:-1] << 8 | codes[1:]]
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0):]
        cuts = np.flatnonzero(np.diff(first[order])) + 1
        for positions in np.split(order, cuts) if len(order) else ():
            queue.add(int(first[positions[0]]), positions.tolist())
        waiting = first.tolist()  # rank under which the pair that starts here waits
        after = list(range(1, len(line) + 1))  # where the token that starts here ends
        before = list(range(-1, len(line)))  # where the token in front of this one starts
        buckets, add = queue.buckets, queue.add
        while queue.top:
            rank, positions = queue.take()
            for i, at in enumerate(positions):
                if waiting[at] != rank:
                    continue  # stale: one of its tokens has been merged since
                gone = after[at]
                end = after[at] = after[gone]
                before[end] = at
                waiting[gone] = -1
                left = before[at]
                lower = False
                for start, stop in ((at, after[end]), (left, end)):
                    new = waiting[start] = rank_of(line[start:stop], -1)
                    if new >= 0:
                        if buckets[new]:
                            buckets[new].append(start)
                        else:
                            add(new, [start])
                        lower |= new < rank
                if lower and i + 1 < len(positions):  # that pair goes before the rest of this bucket
                    add(rank, positions[i + 1:])
                    break
        results, at = [], 1
        for piece in pieces:
            if piece in ranks:
                results.append([ranks[piece]])
            else:
                results.append([])
                stop = at + len(piece)
                while at < stop:
                    results[-1].append(ranks[line[at:after[at]]])
                    at = after[at]
            at += 1
        return results

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; strings of special tokens are ordinary text."""
        known, found, start = self.known, [], 0
        while start < len(texts):
            stop, size = start + 1, len(texts[start])
            while stop < len(texts) and size + len(texts[stop]) <= BLOCK:
                size += len(texts[stop])
                stop += 1
            split = [SPLIT.findall(text) for text in texts[start:stop]]
            if len(known) > REMEMBERED:
                known.clear()
            new = list(set(chain.from_iterable(split)).difference(known))
            for piece, ids in zip(new, self.merge([piece.encode() for piece in new])):
                known[piece] = np.array(ids, np.int32).tobytes()
            found += [np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32) for pieces in split]
            for piece in new:
                if len(piece) > LONG_PIECE:
                    del known[piece]
            start = stop
        return found

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for; they need not be whole characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in pairs})


def with_token_ids(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Every row of ``docs`` with ``token_ids``, the ids of its whole ``text``.

    Null and empty texts have no ids. ``ranks_file`` must be readable on every
    machine. A column ``token_ids`` that is already there is replaced; all
    other columns and repeated rows stay as they are.
    """
    small_batches(docs.sparkSession)
    kept = docs.drop("token_ids")
    schema = StructType([*kept.schema, StructField("token_ids", ArrayType(IntegerType(), False), False)])
    text_at = kept.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_pairs(ranks_file)
        for batch in batches:
            ids = model.encode([text or "" for text in batch.column(text_at).to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=schema.names)
    return kept.mapInArrow(encode, schema)


def with_decoded_bytes(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Every row of ``docs`` with ``decoded``, the bytes that its ``token_ids`` stand for.

    Null and empty lists give no bytes; an id that the vocabulary lacks is an
    error. A column ``decoded`` that is already there is replaced.
    """
    small_batches(docs.sparkSession)
    kept = docs.drop("decoded").withColumn("token_ids", F.coalesce("token_ids", F.array().cast("array<int>")))
    schema = StructType([*kept.schema, StructField("decoded", BinaryType(), False)])
    ids_at = kept.columns.index("token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_pairs(ranks_file)
        for batch in batches:
            decoded = [model.decode(ids.values.to_numpy().tolist()) for ids in batch.column(ids_at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=schema.names)
    return kept.mapInArrow(decode, schema)
