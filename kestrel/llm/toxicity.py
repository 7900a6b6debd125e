"""Toxicity of whole texts with a subsequence string kernel.

The kernel counts the subsequences of LENGTH letters that two strings share
and discounts each by DECAY for every letter that it skips. It therefore finds
an insult inside a longer word, with inserted characters, or spaced out, where
exact matching fails. A text is compared with a few landmark strings: for each
landmark the best match among the text's words counts. The Nyström method turns
these values into coordinates in which a linear support vector machine is
trained; a logistic curve turns its margin into a score.

Landmarks are letter sequences that occur in toxic and almost no other
labelled texts, so no word list is needed and every language works alike.
Near copies of a text count as one, and landmarks are added until every word
with such a sequence has one.
"""

from __future__ import annotations

import heapq
import math
import string
from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from kestrel.llm.dedup import near_duplicate_groups
from kestrel.llm.scratch import small_batches, written
from kestrel.llm.site_quality import fit_logistic
from kestrel.llm.words import WordBlock, word_blocks

LENGTH, DECAY = 4, 0.6
REACH = 3  # two neighbours of a subsequence are at most so many places apart
LEAST = 0.15  # weaker matches count as none
LONGEST = 24  # longer words are compared in overlapping pieces of this length
PUNCTUATION = string.punctuation.encode()  # left out of words, so it hides no insult
WORDS = 20_000  # words compared at once, so that their arrays fit the processor's cache
WHITE_SPACE = string.whitespace.encode()
REMEMBERED = 1_000_000  # words whose result a task keeps


def _codes(strings: list[bytes], width: int) -> np.ndarray:
    return np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)


def _earlier(ending: np.ndarray) -> np.ndarray:
    """Summed over the REACH places before each one along the first axis, discounted for every place between."""
    result = np.zeros_like(ending)
    for back in range(1, min(REACH, len(ending) - 1) + 1):
        result[back:] += np.float32(DECAY ** (back - 1)) * ending[:-back]
    return result


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared subsequences of each pair of rows; zero bytes are padding.

    A contiguous match counts 1, so skipped letters alone are discounted.
    """
    left, right = np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)  # pairs along the last axis
    match = (left[:, None] == right[None]) & (left[:, None] > 0)
    ending = match.astype(np.float32)  # weight of the subsequences that end at this pair of letters
    for _ in range(LENGTH - 1):
        ending = _earlier(_earlier(ending).swapaxes(0, 1)).swapaxes(0, 1) * match
    return ending.sum((0, 1))


def subsequences(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Word, four letters as one number, and weight of every subsequence that the kernel counts."""
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    for steps in product(range(1, REACH + 1), repeat=LENGTH - 1):
        n = max(0, len(letters) - sum(steps))
        keys = letters[:n].copy()
        for at in accumulate(steps):
            keys = keys << np.uint32(8) | letters[at:at + n]
        inside = owner[:n] == owner[len(owner) - n:]
        yield owner[:n][inside], keys[inside], DECAY ** (sum(steps) - len(steps))


class Landmarks:
    """Best matches of texts with the landmark strings."""

    def __init__(self, strings: list[bytes]):
        self.codes = _codes(strings, max(map(len, strings)))
        self.own = kernel(self.codes, self.codes)
        # the landmarks of each subsequence, so that a word costs the same however many landmarks there are
        mark, key, weight = (np.concatenate(x) for x in zip(*((m, k, np.full(len(m), w)) for m, k, w in subsequences(strings))))
        order = np.argsort(key, kind="stable")
        self.mark, self.weight = mark[order], weight[order]
        self.keys, self.first, self.count = np.unique(key[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 18, bool)
        self.maybe[self._slot(self.keys)] = True
        self.seen: set[int] = set()
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return keys * np.uint32(0x9E3779B1) >> np.uint32(14)

    def gram(self) -> np.ndarray:
        """Kernel values between the landmarks, each 1 with itself."""
        n = len(self.codes)
        return np.stack([kernel(np.repeat(self.codes[i:i + 1], n, 0), self.codes) / np.sqrt(self.own[i] * self.own) for i in range(n)])

    def matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, landmark and value of every match of at least LEAST."""
        found = [(np.zeros(0, int), np.zeros(0))]
        for i in range(0, len(words), WORDS):
            pairs, parts = [], []
            for word, key, weight in subsequences(words[i:i + WORDS]):
                likely = self.maybe[self._slot(key)]
                word, key = word[likely], key[likely]
                place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                same = self.keys[place] == key
                word, place = word[same], place[same]
                count = self.count[place]
                entry = np.arange(count.sum()) + np.repeat(self.first[place] - np.cumsum(count) + count, count)
                pairs.append((np.repeat(word, count) + i) * len(self.own) + self.mark[entry])
                parts.append(weight * self.weight[entry])
            pair, which = np.unique(np.concatenate(pairs), return_inverse=True)
            value = np.bincount(which, np.concatenate(parts), len(pair)) / self.own[pair % len(self.own)]
            found.append((pair[value >= LEAST], value[value >= LEAST]))
        pair, value = (np.concatenate(x) for x in zip(*found))
        return *np.divmod(pair, len(self.own)), np.minimum(value, 1.0).astype(np.float32)

    def best(self, block: WordBlock) -> np.ndarray:
        """For each text of a block, its best match with each landmark."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
            self.known.clear()
        distinct, first = np.unique(block.hash, return_index=True)
        new = [(h, i) for h, i in zip(distinct.tolist(), first.tolist()) if h not in self.seen]
        pieces, owners = [], []
        for h, i in new:
            word = block.data[block.start[i]:block.end[i]].tobytes().lower().translate(None, PUNCTUATION)
            for at in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2):
                if len(word) - at >= LENGTH:
                    pieces.append(word[at:at + LONGEST])
                    owners.append(h)
        self.seen.update(h for h, _ in new)
        if pieces:
            word, mark, value = self.matches(pieces)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            for w, a, b in zip(word[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(word)]):
                found, before = (mark[a:b], value[a:b]), self.known.get(owners[w])
                self.known[owners[w]] = found if before is None else tuple(map(np.append, before, found))
        result = np.zeros((block.n_texts, len(self.codes)), np.float32)
        text = block.text_of_word
        found = np.array([h for h in distinct.tolist() if h in self.known], np.uint64)
        if len(found):
            marks, values = zip(*(self.known[h] for h in found.tolist()))
            sizes = np.array([len(m) for m in marks])
            at = np.flatnonzero(np.isin(block.hash, found))
            row, word = np.divmod(np.unique(text[at] * len(found) + np.searchsorted(found, block.hash[at])), len(found))
            ends = np.cumsum(sizes[word])
            place = np.arange(ends[-1]) + np.repeat(np.cumsum(sizes)[word] - ends, sizes[word])
            np.maximum.at(result, (np.repeat(row, sizes[word]), np.concatenate(marks)[place]), np.concatenate(values)[place])
        # letters written apart are read as one word; a letter may have several bytes, and a run ends with its text
        letters = np.append(0, np.cumsum(block.data & 0xC0 != 0x80))
        alone = np.flatnonzero(letters[block.end] - letters[block.start] == 1)
        runs = np.split(alone, np.flatnonzero((np.diff(alone) > 1) | (np.diff(text[alone]) > 0)) + 1)
        pieces, owners = [], []
        for run in runs:
            if len(run) >= LENGTH:
                word = block.data[block.start[run[0]]:block.end[run[-1]]].tobytes().lower().translate(None, WHITE_SPACE)
                for at in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2):
                    pieces.append(word[at:at + LONGEST])
                    owners.append(text[run[0]])
        if pieces:
            word, mark, value = self.matches(pieces)
            np.maximum.at(result, (np.array(owners)[word], mark), value)
        return result


def _compared(docs: DataFrame, strings: list[bytes], weights: np.ndarray | None = None) -> DataFrame:
    """The columns of ``docs`` but its last, the text, and ``_best``: its best match with each landmark.

    With ``weights``, one for each landmark and a bias, ``_best`` is their weighted sum.
    """
    small_batches(docs.sparkSession)
    schema = docs.drop(docs.columns[-1]).schema.add("_best", ArrayType(FloatType()) if weights is None else DoubleType())

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Landmarks(strings)
        for batch in batches:
            for block in word_blocks(batch.columns[-1], fold_case=True):
                best = marks.best(block)
                ends = np.arange(block.n_texts + 1, dtype=np.int32) * len(strings)
                kept = [c.slice(block.first_text, block.n_texts) for c in batch.columns[:-1]]
                result = (pa.ListArray.from_arrays(pa.array(ends), pa.array(best.reshape(-1))) if weights is None
                          else pa.array((best * weights[:-1]).sum(1) + weights[-1]))
                yield pa.RecordBatch.from_arrays([*kept, result], names=schema.names)
    return docs.mapInArrow(match, schema)


def _parts(word: str) -> set[str]:
    return {word[i:i + n] for n in (4, 5, 6) for i in range(len(word) - n + 1)}


def cover_words(words: dict[str, int], telling: dict[str, int]) -> list[str]:
    """Telling sequences such that every word with one has a chosen one.

    ``words`` has the number of toxic texts of each word, ``telling`` the
    number of other texts of each sequence. The sequence that explains most
    of what is still unexplained comes next; of about equal ones, the one in
    the fewest other texts, then the longest.
    """
    inside = {word: _parts(word) & telling.keys() for word in words}
    holders: dict[str, list[str]] = {part: [] for part in telling}
    for word, parts in inside.items():
        for part in parts:
            holders[part].append(word)
    gain = {part: sum(words[w] for w in held) for part, held in holders.items() if held}

    def rank(part: str) -> tuple[int, int, int, str]:
        return -round(8 * math.log(gain[part])), telling[part], -len(part), part

    queue, chosen = [rank(part) for part in gain], []
    heapq.heapify(queue)
    while queue:
        part = heapq.heappop(queue)[-1]
        if gain[part] and queue and rank(part) > queue[0]:  # it explains less than when it was queued
            heapq.heappush(queue, rank(part))
        elif gain[part]:
            chosen.append(part)
            for word in holders[part]:
                for other in inside.pop(word, ()):
                    gain[other] -= words[word]
    return chosen


def find_landmarks(sample: DataFrame) -> list[bytes]:
    """Letter sequences of 4 to 6 letters that mark toxic texts.

    ``sample`` has text, label and ``copies``, which is equal for near copies
    of one text; they count once.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    toxic, other = (F.when(F.col("label") == k, F.col("copies")) for k in (1, 0))
    words = written(sample.select("label", "copies", F.explode(F.array_distinct(F.split(lower, r"[^\p{L}]+"))).alias("word"))
                    .where("length(word) >= 4").groupBy("word").agg(F.collect_set(toxic).alias("a"), F.collect_set(other).alias("b")), "toxicity-words")

    def parts(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length("word") - length + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.substring(F.col("word"), at, F.lit(length)))

    def is_telling(a: Column, b: Column) -> Column:
        return (a >= 3) & (a / sizes[0] >= 20 * (b + 0.25) / sizes[1])

    sizes = sample.agg(F.count_distinct(toxic), F.count_distinct(other)).first()
    each = F.explode(F.array_distinct(F.concat(parts(4), parts(5), parts(6)))).alias("part")
    # bounds on the numbers of texts leave few sequences whose texts have to be told apart
    possible = (words.select(F.size("a").alias("a"), F.size("b").alias("b"), each).groupBy("part")
                .agg(F.sum("a").alias("a"), F.max("b").alias("b")).where(is_telling(F.col("a"), F.col("b"))).select("part"))
    held = written(words.select("word", "a", "b", each).join(possible, "part"), "toxicity-parts")
    telling = (held.groupBy("part").agg(*[F.size(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in "ab"])
               .where(is_telling(F.col("a"), F.col("b"))).select("part", "b"))
    found = {row.part: row.b for row in telling.collect()}
    counts = held.where(F.size("a") > 0).join(telling.select("part"), "part", "left_semi").select("word", F.size("a").alias("a")).distinct()
    return [part.encode() for part in cover_words({row.word: row.a for row in counts.collect()}, found)]


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0, steps: int = 30) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton's method; the last weight is the bias."""
    x, sign = np.column_stack([x, np.ones(len(x))]), np.where(y > 0, 1.0, -1.0)
    balance = np.where(y > 0, len(y) / (2 * max(y.sum(), 1)), len(y) / (2 * max((1 - y).sum(), 1)))
    ridge, weights = np.eye(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(steps):
        inside = sign * (x @ weights) < 1
        heavy = x[inside] * (cost * balance[inside])[:, None]
        new = np.linalg.solve(heavy.T @ x[inside] + ridge, heavy.T @ sign[inside])
        if np.abs(new - weights).max() < 1e-6:
            break
        weights = new
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, training_rows: int = 9000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every document.

    Labels are learned only from rows of ``labels`` (``doc_id``, ``toxic``)
    for which ``learn_from`` holds, on at most ``training_rows`` documents, up
    to a third of them toxic. Null labels are ignored; a document with both
    labels counts as toxic. Null and empty texts match nothing and score low.
    Without labels of both kinds, or without any telling letter sequence,
    every score is the share of toxic labels.
    """
    small_batches(docs.sparkSession)
    known = (labels.where(learn_from & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("label")))
    ranked = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for k, n in ((1, training_rows // 3), (0, training_rows - training_rows // 3))]
    sample = written(docs.select("doc_id", "text").join(F.broadcast(ranked[0].union(ranked[1])), "doc_id")
                     .select("label", "text", F.monotonically_increasing_id().alias("_row")), "toxicity-sample")
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    strings = []
    if 0 < share < 1:
        # texts with nearly the same set of words are copies, whatever the order
        copies = near_duplicate_groups(sample.select("_row", F.col("_row").alias("doc_id"), "text"), width=1)
        strings = find_landmarks(sample.join(copies.select("_row", F.col("component_id").alias("copies")), "_row"))
    if not strings:
        return docs.select("doc_id", F.lit(float(share)).alias("score"))

    # fetched as Arrow columns: one float32 per landmark and labelled text
    rows = _compared(sample.select("label", "text"), strings).toArrow()
    y = rows["label"].to_numpy().astype(float)
    x = rows["_best"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
    values, vectors = np.linalg.eigh(Landmarks(strings).gram())
    project = vectors / np.sqrt(np.maximum(values, 0.05))  # Nyström: the inverse root of the landmarks' kernel
    weights = fit_svm(x @ project, y)
    slope, shift = fit_logistic(((x @ project) @ weights[:-1] + weights[-1])[:, None], y, penalty=0.1)
    direct = project @ weights[:-1] * slope
    scored = _compared(docs.select("doc_id", "text"), strings, np.append(direct, weights[-1] * slope + shift))
    return scored.select("doc_id", (1 / (1 + F.exp(-F.col("_best")))).alias("score"))
