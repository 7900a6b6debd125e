"""Exact token counts of whole texts from a compiled byte-level BPE tokenizer.

Two deterministic transducers replace the tokenizer's search.

The first splits a text into the pieces that BPE never merges across. It has a
handful of states, so a text is cut into short chunks, every chunk's map from
entry state to exit state is found at once, the maps are composed by a parallel
prefix scan, and a last pass marks where pieces begin.

The second reads a piece byte by byte; each transition carries how many tokens
the byte adds (or takes away, where it completes a longer token). A state holds
the last token so far and the tokens that may still be completed. This is
enough, because a token sequence is the BPE encoding of its text exactly if
every two neighbours in it are. States are compiled when first met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kestrel.llm.scratch import small_batches
from kestrel.llm.tokens import BYTE_LEVEL_SPLIT, byte_level_model, encoder

# symbols: what the splitter sees of a character. A contraction is an apostrophe
# with its one or two letters; a joining space is followed by something else than
# white space and belongs to it.
LETTER, NUMBER, OTHER, CONTRACTION_1, CONTRACTION_2, JOINING, SPACE_ALONE, SPACE_RUN, BREAK = range(9)
# states: what the last character belongs to
(BOUNDARY, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINED, IN_SPACES, ONE_MORE, TWO_MORE) = range(8)
SYMBOLS, STATES, CHUNK = 9, 8, 64
SEPARATOR = "\ud800"  # cannot occur in a text


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins, by state * SYMBOLS + symbol."""
    follow, begins = np.zeros((STATES, SYMBOLS), np.uint8), np.ones((STATES, SYMBOLS), bool)
    for symbol, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        follow[:, symbol] = state
        begins[[state, JOINED], symbol] = False
    for symbol, state in ((CONTRACTION_1, ONE_MORE), (CONTRACTION_2, TWO_MORE)):
        follow[:, symbol] = state
        follow[[IN_OTHERS, JOINED], symbol] = IN_OTHERS  # there the apostrophe continues a run
        begins[[IN_OTHERS, JOINED], symbol] = False
    follow[:, JOINING], follow[:, SPACE_ALONE], follow[:, SPACE_RUN], follow[:, BREAK] = JOINED, BOUNDARY, IN_SPACES, BOUNDARY
    begins[IN_SPACES, SPACE_RUN] = False
    follow[TWO_MORE], follow[ONE_MORE] = ONE_MORE, BOUNDARY
    begins[[ONE_MORE, TWO_MORE]] = False
    return follow.reshape(-1), begins.reshape(-1)


NEXT, BEGINS = _splitter()


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_RUN for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0xD800))) + SEPARATOR * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE_RUN)):
        for found in regex.finditer(pattern, every):
            kinds[found.start():found.end()] = kind
    kinds[ord(SEPARATOR)] = BREAK
    return kinds


def _symbols(codes: np.ndarray) -> np.ndarray:
    symbols = _character_kinds()[codes]
    space = symbols == SPACE_RUN
    last = space[:-1] & ~space[1:] & (symbols[1:] != BREAK)
    symbols[:-1][last] = np.where(codes[:-1][last] == 32, JOINING, SPACE_ALONE)
    for i in np.flatnonzero(codes == 39):
        after = "".join(map(chr, codes[i + 1:i + 3]))
        if after[:1] in ("s", "t", "m", "d"):
            symbols[i] = CONTRACTION_1
        elif after in ("re", "ve", "ll"):
            symbols[i] = CONTRACTION_2
    return symbols


def piece_starts(text: str) -> np.ndarray:
    """Where pieces begin in texts that are joined, and closed, by SEPARATOR; separators are pieces too."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbols(codes)
    chunks = np.pad(symbols, (0, -len(symbols) % CHUNK), constant_values=BREAK).reshape(-1, CHUNK).T
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (chunks.shape[1], 1))
    for column in chunks:  # the exit state of each chunk for every entry state
        maps = NEXT[maps * np.uint8(SYMBOLS) + column[:, None]]
    reach = 1
    while reach < len(maps):  # prefix scan: each map composed with those of all chunks before it
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.append(np.uint8(BOUNDARY), maps[:-1, BOUNDARY])
    begins = np.empty(chunks.shape, bool)
    for i, column in enumerate(chunks):
        turn = state * np.uint8(SYMBOLS) + column
        begins[i], state = BEGINS[turn], NEXT[turn]
    return np.flatnonzero(begins.T.reshape(-1)[:len(codes)])


class CountingTransducer:
    """Counts the tokens of a piece; states and transitions are compiled on demand."""

    REMEMBERED = 400_000  # transitions, and pieces, that are kept before memory is released
    FEW = 100  # below so many longer tokens, it is checked whether any can still be completed

    def __init__(self, ids: dict[bytes, int]):
        import tiktoken

        self.ids = ids
        self.bpe = tiktoken.Encoding("pieces", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ids, special_tokens={})
        self.child: dict[int, int] = {}  # trie over the tokens' bytes: node * 256 + byte
        self.children: list[list[int]] = [[]]
        self.token: list[bytes | None] = [None]
        self.longer = [0]  # tokens below each node
        for token in ids:
            if self.bpe._encode_single_piece(token) == [ids[token]]:  # else no merge ever makes it
                node = 0
                for byte in token:
                    self.longer[node] += 1
                    below = self.child.get(node << 8 | byte)
                    if below is None:
                        below = self.child[node << 8 | byte] = len(self.token)
                        self.token.append(None)
                        self.children.append([])
                        self.longer.append(0)
                        self.children[node].append(below)
                    node = below
                self.token[node] = token
        self._forget()

    def _forget(self) -> None:
        self.states: dict[tuple, int] = {(None, ()): 0}
        self.state: list[tuple] = [(None, ())]
        self.step: dict[int, tuple[int, int]] = {}
        self.open: dict[tuple, bool] = {}
        self.known: dict[str, int] = {SEPARATOR: 0}

    def _neighbours(self, left: bytes | None, right: bytes) -> bool:
        return left is None or self.bpe._encode_single_piece(left + right) == [self.ids[left], self.ids[right]]

    def _completable(self, node: int, before: bytes | None) -> bool:
        if before is None or self.longer[node] > self.FEW or not self.longer[node]:
            return self.longer[node] > 0
        if (node, before) not in self.open:
            rest, found = list(self.children[node]), False
            while rest and not found:
                at = rest.pop()
                found = self.token[at] is not None and self._neighbours(before, self.token[at])
                rest += self.children[at]
            self.open[node, before] = found
        return self.open[node, before]

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        """The transition from a state over a byte: the next state and the change in the count."""
        last, pending = self.state[number]
        # candidates: trie node, token before it, count up to there less the count so far
        grown = [(self.child.get(node << 8 | byte), before, count) for node, before, count in (*pending, (0, last, 0))]
        grown = [g for g in grown if g[0] is not None]
        token, change = next((self.token[node], count + 1) for node, before, count in grown
                             if self.token[node] is not None and self._neighbours(before, self.token[node]))
        key = token, tuple((node, before, count - change) for node, before, count in grown if self._completable(node, before))
        if key not in self.states:
            self.states[key] = len(self.state)
            self.state.append(key)
        self.step[number << 8 | byte] = self.states[key], change
        return self.step[number << 8 | byte]

    def count(self, piece: str) -> int:
        total = self.known.get(piece)
        if total is None:
            if len(self.step) > self.REMEMBERED or len(self.known) > self.REMEMBERED:
                self._forget()
            state = total = 0
            for byte in piece.encode():
                state, change = self.step.get(state << 8 | byte) or self._compile(state, byte)
                total += change
            self.known[piece] = total
        return total


@lru_cache(maxsize=2)
def _compiled(path: str) -> tuple[CountingTransducer, re.Pattern | None] | None:
    model = byte_level_model(path)
    if model is None:
        return None
    special = re.compile("|".join(map(re.escape, sorted(model[1], key=len, reverse=True)))) if model[1] else None
    return CountingTransducer(model[0]), special


def count_tokens(texts: list[str], path: str) -> np.ndarray:
    """Tokens of each text, without added begin or end tokens."""
    compiled = _compiled(path)
    if compiled is None:  # not a byte-level BPE: only the tokenizer itself knows
        return np.array([len(encoder(path)(t)) for t in texts], np.int64)
    transducer, special = compiled
    counts = np.zeros(len(texts), np.int64)
    parts, owners = [], []
    for i, text in enumerate(texts):
        cut = special.split(text) if special else [text]
        counts[i] = len(cut) - 1  # special strings are one token each
        parts += cut
        owners += [i] * len(cut)
    joined = SEPARATOR.join(parts) + SEPARATOR
    starts = piece_starts(joined).tolist()
    pieces = [joined[a:b] for a, b in zip(starts, [*starts[1:], len(joined)])]
    known = transducer.known
    totals = np.array([known[p] if p in known else transducer.count(p) for p in pieces])
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1  # each part's closing separator
    sums = np.cumsum(totals)[np.searchsorted(starts, ends)]
    np.add.at(counts, owners, np.diff(sums, prepend=0))
    return counts


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """All columns but the text, and the exact number of its tokens (null and empty texts: 0).

    A column that is already called ``name`` is replaced.
    """
    small_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text, name)]
    source = docs.select(*kept, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    schema = source.drop("_text").schema.add(name, LongType())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, at = batch.column(len(kept)).to_pylist(), [], 0
            while at < len(texts):  # about a million characters at a time
                stop, size = at, 0
                while stop < len(texts) and size < 1 << 20:
                    size += len(texts[stop])
                    stop += 1
                counts.append(count_tokens(texts[at:stop], tokenizer))
                at = stop
            if counts:
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(np.concatenate(counts))], names=schema.names)

    return source.mapInArrow(count, schema)
