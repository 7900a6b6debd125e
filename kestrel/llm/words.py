"""Words and word shingles of whole texts as numpy arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical
tab, form feed and carriage return. Those bytes never occur inside a
multi-byte UTF-8 character, so splitting the UTF-8 bytes equals splitting the
text. Words are represented by a 64-bit polynomial hash that is the same in
every process, which lets tasks compare words and shingles without strings.

Texts are handled in blocks of a few megabytes, so the arrays of a task stay
bounded however many rows an Arrow batch carries. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijective scrambling of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    """A 64-bit value per byte, 0 for white space; with fold_case A-Z equal a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    values = mix((codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    values[_SPACES] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_IS_WORD = np.ones(256, bool)
_IS_WORD[_SPACES] = False
_powers = np.ones(1, np.uint64)


def _power_table(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        steps = np.full(max(length, 256), 0x2545F4914F6CDD1D, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offsets of each text in it."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class WordBlock:
    """The words of consecutive texts."""
    first_text: int        # row of the block's first text in its batch
    data: np.ndarray       # UTF-8 bytes of the block
    text_at: np.ndarray    # byte offsets of the texts, one more than there are texts
    start: np.ndarray      # byte offset of each word
    end: np.ndarray        # byte offset behind each word
    hash: np.ndarray       # 64-bit hash of each word
    words_at: np.ndarray   # index of each text's first word, one more than there are texts

    @property
    def n_texts(self) -> int:
        return len(self.text_at) - 1

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.words_at))


def word_blocks(texts: pa.Array, fold_case: bool = False) -> Iterator[WordBlock]:
    """Words of every text in blocks of about BLOCK_BYTES; a longer text is a block of its own."""
    data, offsets = utf8(texts)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield _split(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], fold_case)
        row = stop


def _split(row: int, data: np.ndarray, text_at: np.ndarray, fold_case: bool) -> WordBlock:
    inside = _IS_WORD[data]
    opens, closes = inside.copy(), np.zeros(len(data) + 1, bool)
    opens[1:] &= ~inside[:-1]
    edges = text_at[(text_at > 0) & (text_at < len(data))]  # a word never spans two texts
    opens[edges] = inside[edges]
    closes[1:] = inside
    closes[1:-1] &= ~inside[1:] | opens[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    if len(start):
        spans = np.diff(start, append=len(data))
        place = np.arange(start[0], len(data)) - np.repeat(start, spans)
        place[~inside[start[0]:]] = 0
        values = _VALUES[fold_case][data[start[0]:]]
        values *= _power_table(int((end - start).max()))[place]
        hashes = mix(np.add.reduceat(values, start - start[0]))
    else:
        hashes = np.zeros(0, np.uint64)
    return WordBlock(row, data, text_at, start, end, hashes, np.searchsorted(start, text_at))


def shingles_in_order(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of each text in reading order, with the text of each.

    A shingle is ``width`` consecutive words. A text with fewer words has one
    shingle, its whole word sequence; a text without words has none.
    """
    n_words = np.diff(block.words_at)
    combined = np.zeros(len(block.hash), np.uint64)
    step = np.uint64(0x9FB21C651E98DF25)
    for k in range(width):
        combined[:len(combined) - k] = (combined[:len(combined) - k] * step) + block.hash[k:]
    text = block.text_of_word
    whole = np.arange(len(text)) + width <= block.words_at[text + 1]
    keys, owner = combined[whole], text[whole]
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    if len(short):
        values = n_words[short].astype(np.uint64)
        for k in range(width - 1):
            has = n_words[short] > k
            values[has] = values[has] * step + block.hash[block.words_at[short[has]] + k]
        place = np.searchsorted(owner, short)
        keys, owner = np.insert(keys, place, values), np.insert(owner, place, short)
    return mix(keys), owner


def shingles(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and the offsets of each text's part."""
    keys, owner = shingles_in_order(block, width)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[new], owner[new]
    return keys, np.searchsorted(owner, np.arange(block.n_texts + 1))
