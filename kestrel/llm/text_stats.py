"""Counts over the words, lines and characters of whole texts.

One pass over the UTF-8 bytes of each Arrow batch gives every count as a
numpy array; no text becomes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kestrel.llm.scratch import small_batches
from kestrel.llm.words import WordBlock, mix, word_blocks

#: n_words; word_chars: code points in words; n_symbols: characters of #*$%&|<>;
#: n_upper: characters A-Z; n_distinct: distinct words; n_lines: lines with a word;
#: n_dup_lines: of those, equal to an earlier line; n_repeat_words: words inside
#: five-word windows that occur at least twice in the text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_upper", "n_distinct", "n_lines", "n_dup_lines", "n_repeat_words")
WINDOW = 5
_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
_LINE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _totals(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many marks each text has; ``at`` are the offsets of the texts."""
    return np.diff(np.append(0, np.cumsum(marks))[at])


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur again in the same text, and which of them are not the first there."""
    keys = mix(keys + mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order], later[order] = same[1:] | same[:-1], same[:-1]
    return repeated, later


def block_counts(block: WordBlock) -> list[np.ndarray]:
    """The COUNTS of each text of a block."""
    data, text_at, words = block.data, block.text_at, np.diff(block.words_at)
    owner = block.text_of_word
    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    chars = np.append(0, np.cumsum(letters[block.end] - letters[block.start]))
    _, later = _repeats(block.hash, owner)

    # lines: from a text's start or behind a newline, up to the next one
    breaks = np.flatnonzero(data == 10)
    line_at = np.unique(np.concatenate([text_at[:-1], breaks + 1]))
    line_at = line_at[line_at < len(data)]
    line_text = np.searchsorted(text_at, line_at, "right") - 1
    has_word = np.diff(np.searchsorted(block.start, np.append(line_at, len(data)))) > 0
    if len(line_at):
        spans = np.diff(line_at, append=len(data))
        place = np.arange(len(data)) - np.repeat(line_at, spans)
        values = _LINE_VALUES[data] * mix(place.astype(np.uint64) + np.uint64(1)) * (data != 10)
        lines = np.add.reduceat(values, line_at)
    else:
        lines = np.zeros(0, np.uint64)
    lines, line_text = lines[has_word], line_text[has_word]
    _, again = _repeats(lines, line_text)

    inside = np.zeros(len(block.hash) + 1, np.int64)
    first = np.flatnonzero(np.arange(len(owner)) + WINDOW <= block.words_at[owner + 1])
    if len(first):
        windows = np.zeros(len(first), np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0x9FB21C651E98DF25) + block.hash[first + k]
        repeated, _ = _repeats(windows, owner[first])
        np.add.at(inside, first[repeated], 1)
        np.add.at(inside, first[repeated] + WINDOW, -1)
    in_repeat = np.cumsum(inside)[:-1] > 0

    return [words, np.diff(chars[block.words_at]), _totals(_SYMBOL[data], text_at),
            _totals((data >= 65) & (data <= 90), text_at), words - _totals(later, block.words_at),
            np.bincount(line_text, minlength=block.n_texts), np.bincount(line_text, again, block.n_texts).astype(np.int64),
            _totals(in_repeat, block.words_at)]


def text_counts(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The ``keys`` columns of every row and ``_counts``, a struct of the COUNTS of its text (null: all 0)."""
    small_batches(docs.sparkSession)
    source = docs.select(*[F.col(k) for k in keys], F.col(text).cast("string").alias("_text"))
    schema = source.drop("_text").schema.add("_counts", StructType([StructField(n, LongType()) for n in COUNTS]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = zip(*[block_counts(b) for b in word_blocks(batch.column(len(keys)))])
                counts = pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns], COUNTS)
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], counts], names=schema.names)

    return source.mapInArrow(count, schema)
