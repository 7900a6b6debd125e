"""Personal data in whole texts: fixed patterns and a trained tagger.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual form. A linear-chain conditional random field over word
shapes adds what is written differently, such as ``name [at] host.org`` or a
phone number without a country code. It is trained on a small labelled table
and decoded with Viterbi for many word sequences at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from kestrel.llm.labelled_contacts import KINDS, labelled_sentences
from kestrel.llm.scratch import small_batches

_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKS = re.compile(r"[0-9@+]|[\[(]at[\])]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PIECE = 80  # longer words are tagged in pieces of this length that overlap by half


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    return 16 <= len(_digits(text)) <= 19 and passes_luhn(_digits(text))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every pattern match, in the order of KINDS and then by place."""
    spans, at, behind = [], text.find("@"), 0
    while at >= 0:  # an address is found from its @, so long words without one cost nothing
        low = at
        while low > behind and (text[low - 1].isascii() and text[low - 1].isalnum() or text[low - 1] in "._%+-"):
            low -= 1
        host = _HOST.match(text, at + 1) if low < at else None
        if host:
            spans.append(("email", low, host.end()))
        behind = host.end() if host else at + 1
        at = text.find("@", behind)
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def word_features(word: str) -> list[str]:
    """Shapes of a word: its characters by kind with run lengths, and coarser signs."""
    word = word.strip(",;:!?\"'").rstrip(".")
    shape = re.sub(r"[^\W\d_]+", "a", word)
    shape = re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 17)}>", shape)
    n = len(_digits(word))
    signs = re.sub(r"[^@.()\[\]+-]", "", word)[:8]
    return [f"shape {shape}", f"signs {signs}", f"digits {min(n, 20)}", f"all digits {n == len(word)}",
            f"at {bool(re.search(r'@|[(\[]at[)\]]', word))}", f"letters {bool(re.search(r'[^\W\d_]', word))}"]


class Tagger:
    """A linear-chain conditional random field; tag 0 is no personal data."""

    TAGS = 1 + len(KINDS)

    def __init__(self, table: list[tuple[str, list[tuple[str, int, int]]]], steps: int = 120, rate: float = 0.2):
        words = [[m.span() for m in _WORD.finditer(text)] for text, _ in table]
        tags = [[next((1 + KINDS.index(k) for k, a, b in spans if start < b and end > a), 0) for start, end in row]
                for (_, spans), row in zip(table, words)]
        self.index: dict[str, int] = {}
        rows = [[self._features(text, row, i, True) for i in range(len(row))] for (text, _), row in zip(table, words)]
        length = max(map(len, rows))
        width = max(len(f) for row in rows for f in row)
        empty = len(self.index)  # its weight stays 0
        inputs = np.full((len(rows), length, width), empty)
        truth, mask = np.zeros((len(rows), length), int), np.zeros((len(rows), length), bool)
        for r, row in enumerate(rows):
            for i, f in enumerate(row):
                inputs[r, i, :len(f)], truth[r, i], mask[r, i] = f, tags[r][i], True
        self.weights, self.chain = np.zeros((empty + 1, self.TAGS)), np.zeros((self.TAGS, self.TAGS))
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (self.weights, self.chain)]
        for step in range(1, steps + 1):  # Adam on the penalized log likelihood
            for w, gradient, (mean, square) in zip((self.weights, self.chain), self._gradient(inputs, truth, mask), moments):
                gradient = gradient / len(rows) - 1e-4 * w
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                w += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            self.weights[empty] = 0

    def _features(self, text: str, words: list[tuple[int, int]], i: int, grow: bool = False) -> list[int]:
        names = [f"{shift} {name}" for shift in (-1, 0, 1) if 0 <= i + shift < len(words)
                 for name in word_features(text[slice(*words[i + shift])])]
        if grow:
            return [self.index.setdefault(n, len(self.index)) for n in names]
        return [self.index[n] for n in names if n in self.index]

    def _gradient(self, inputs: np.ndarray, truth: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Observed less expected counts of features and of neighbouring tags."""
        scores = self.weights[inputs].sum(2)
        n, length, tags = scores.shape
        forward, backward = scores.copy(), np.zeros_like(scores)

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis, keepdims=True)
            return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))
        for i in range(1, length):
            step = total(forward[:, i - 1, :, None] + self.chain, 1) + scores[:, i]
            forward[:, i] = np.where(mask[:, i, None], step, forward[:, i - 1])
        for i in range(length - 2, -1, -1):
            step = total(self.chain + (scores[:, i + 1] + backward[:, i + 1])[:, None, :], 2)
            backward[:, i] = np.where(mask[:, i + 1, None], step, 0)
        whole = total(forward[:, -1], 1)
        expected = np.exp(forward + backward - whole[:, None, None]) * mask[:, :, None]
        missing = np.repeat((np.eye(tags)[truth] * mask[:, :, None] - expected).reshape(-1, tags), inputs.shape[2], 0)
        weights = np.column_stack([np.bincount(inputs.reshape(-1), m, len(self.weights)) for m in missing.T])
        pair = mask[:, 1:]
        joint = np.exp(forward[:, :-1, :, None] + self.chain + (scores + backward)[:, 1:, None, :] - whole[:, None, None, None])
        chain = -(joint * pair[:, :, None, None]).sum((0, 1))
        np.add.at(chain, (truth[:, :-1][pair], truth[:, 1:][pair]), 1)
        return weights, chain

    def tag(self, sequences: list[tuple[str, list[tuple[int, int]]]]) -> list[np.ndarray]:
        """The most likely tags of each sequence of words, by Viterbi over all sequences at once."""
        if not sequences:
            return []
        lengths = np.array([len(words) for _, words in sequences])
        scores = np.zeros((len(sequences), lengths.max(), self.TAGS))
        for s, (text, words) in enumerate(sequences):
            for i in range(len(words)):
                scores[s, i] = self.weights[self._features(text, words, i)].sum(0)
        best, back = scores[:, 0], np.tile(np.arange(self.TAGS), (*scores.shape[:2], 1))
        for i in range(1, scores.shape[1]):
            options = best[:, :, None] + self.chain
            going = (lengths > i)[:, None]
            back[:, i] = np.where(going, options.argmax(1), back[:, i])
            best = np.where(going, options.max(1) + scores[:, i], best)
        path = np.zeros(scores.shape[:2], int)
        path[:, -1] = best.argmax(1)
        for i in range(scores.shape[1] - 1, 0, -1):
            path[:, i - 1] = back[np.arange(len(path)), i, path[:, i]]
        return [row[:n] for row, n in zip(path, lengths)]


@lru_cache(maxsize=1)
def tagger() -> Tagger:
    """The tagger trained on the labelled table."""
    return Tagger(labelled_sentences())


def _pieces(start: int, end: int) -> list[tuple[int, int]]:
    """A word, or the overlapping pieces of a long one."""
    if end - start <= PIECE:
        return [(start, end)]
    return [(at, min(at + PIECE, end)) for at in range(start, end - PIECE // 2, PIECE // 2)]


def _windows(text: str) -> list[list[tuple[int, int]]]:
    """Words with a digit, an @ or a written-out (at), each with two words on either side."""
    words = [piece for m in _WORD.finditer(text) for piece in _pieces(*m.span())]
    marked = [i for i, (a, b) in enumerate(words) if _MARKS.search(text, a, b)]
    groups: list[list[int]] = []
    for i in marked:
        if groups and i - 2 <= groups[-1][1] + 1 and i - groups[-1][0] < 200:
            groups[-1][1] = i + 2
        else:
            groups.append([max(i - 2, groups[-1][1] + 1 if groups else 0), i + 2])
    return [words[a:b + 1] for a, b in groups]


def _plausible(kind: str, value: str) -> bool:
    digits = len(_digits(value))
    return {"email": bool(re.search(r"(@|[\[(]at[\])]).*\w", value)), "ip": value.count(".") == 3 and digits >= 4 and _is_ip(re.sub(r"[^0-9.]", "", value)),
            "card": _is_card(value), "phone": 7 <= digits <= 15 and not re.search(r"[^\W\d_]", value)}[kind]


def find_spans(texts: list[str], model: Tagger) -> list[list[tuple[str, int, int]]]:
    """All spans of each text: those of the patterns, then the tagger's, called likely_email and so on."""
    result = [pattern_spans(t) if _MARKS.search(t) else [] for t in texts]
    windows = [(i, words) for i, t in enumerate(texts) if _MARKS.search(t) for words in _windows(t)]
    added: dict[int, list[tuple[str, int, int]]] = {}
    for (i, words), tags in zip(windows, model.tag([(texts[i], words) for i, words in windows])):
        cuts = np.flatnonzero(np.diff(tags)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(tags)]):
            if tags[a]:
                start, kind = words[a][0], KINDS[tags[a] - 1]
                value = texts[i][start:words[b - 1][1]].rstrip(".,;:!?\"'")
                start, value = start + len(value) - len(value.lstrip("\"'")), value.lstrip("\"'")
                span = (f"likely_{kind}", start, start + len(value))
                if _plausible(kind, value) and not any(s < span[2] and e > start for _, s, e in result[i]):
                    added.setdefault(i, []).append(span)
    for i, spans in added.items():
        result[i] += sorted(spans, key=lambda s: (KINDS.index(s[0][7:]), s[1]))
    return result


def replace_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind, as in <EMAIL>; of overlapping spans, all is covered."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            parts += [text[at:start], f"<{kind.removeprefix('likely_').upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


def with_personal_data(docs: DataFrame, text: str = "text", replace: bool = False) -> DataFrame:
    """Every document with ``_spans``: kind, start and end (exclusive) in characters.

    With ``replace`` the spans are replaced in the text by their kinds. Null
    and empty texts have no spans and stay as they are; all columns are kept.
    """
    small_batches(docs.sparkSession)
    docs = docs.drop("_spans")
    schema = StructType([*docs.schema.fields, StructField("_spans", SPANS)])
    at = docs.columns.index(text)
    model = tagger()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = batch.column(at).to_pylist()
            found = find_spans([t or "" for t in texts], model)
            columns = list(batch.columns)
            if replace:
                columns[at] = pa.array([t and replace_spans(t, s) for t, s in zip(texts, found)], batch.schema.field(at).type)
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, kind)], names=schema.names)

    return docs.mapInArrow(find, schema)
