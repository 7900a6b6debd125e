"""Spelling variants of words over a whole corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such words have almost the same letters, so words are arranged in a
trie by how often they hold each group of letters, one group per level. A
search walks down the trie depth first and may once take a branch with one
letter more of a group, and then once one with a letter fewer; words at the
leaves it reaches are compared letter by letter. The surplus comes first, since
each pair is looked for from the word with fewer letters where the two first differ.

The trie grows with the vocabulary, so tasks share it: below its top, which
splits every branch that holds more than BRANCH words, each branch belongs to
one task. A word is stored in one branch and looked up in every branch that its
search reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.scratch import written

#: Letters counted at each level of the trie; the last level counts all others.
GROUPS = ["e", "t", "n", "a", "i", "h", "r", "s", "o", "d", "l", "cu", "gm"]
LEVELS = len(GROUPS) + 1
BRANCH = 50_000  # words of a branch that one task holds
WIDTH = 40  # longer words are compared one by one
PAIRS = 500_000  # pairs compared at once
Counts = tuple[int, ...]


def letter_runs(docs: DataFrame, least: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``least`` Latin letters in ``text``.

    Only A-Z are lower-cased. Null texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))


def letter_counts(word: str) -> Counts:
    """How many letters of each group a word has, and how many others."""
    counts = [sum(map(word.count, group)) for group in GROUPS]
    return *counts, len(word) - sum(counts)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character separates two words."""
    if len(a) > len(b):
        a, b = b, a
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


class Words:
    """Words as rows of character codes, for comparing many pairs at once."""

    def __init__(self, words: list[str]):
        self.words, self.length = words, np.array(list(map(len, words)))
        codes = np.array([word[:WIDTH] for word in words], f"U{WIDTH + 1}").view(np.uint32).reshape(-1, WIDTH + 1)
        self.codes = codes.astype(np.min_scalar_type(codes.max(initial=0)))

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of rows, whether one edit separates the words."""
        swap = self.length[a] > self.length[b]
        short, long = np.where(swap, b, a), np.where(swap, a, b)
        x, y = self.codes[short], self.codes[long]
        differ = x != y
        same_length = self.length[short] == self.length[long]
        result = same_length & (differ.sum(1) == 1)
        # with one letter more in y: equal up to some place in front of it, and shifted by one behind it
        at = np.flatnonzero(self.length[long] - self.length[short] == 1)
        shifted = x[at, :-1] != y[at, 1:]
        last = np.where(shifted.any(1), WIDTH - shifted[:, ::-1].argmax(1), 0)
        result[at] = last <= differ[at].argmax(1)
        for i in np.flatnonzero(self.length[long] > WIDTH):
            result[i] = one_edit_apart(self.words[a[i]], self.words[b[i]])
        return result


class Trie:
    """Numbered leaves by the letter counts of the levels from ``top`` on."""

    def __init__(self, leaves: list[Counts], top: int = 0):
        self.top, self.root = top, {}
        for number, counts in enumerate(leaves):
            node = self.root
            for count in counts[top:-1]:
                node = node.setdefault(count, {})
            node[counts[-1]] = number

    def reached(self, counts: Counts, spent: int = 0) -> list[int]:
        """Leaves with the same letters but for one letter more and one fewer.

        ``spent`` is 0 before the letter more, 1 behind it, and 2 when both are used.
        """
        found, paths = [], [(self.root, self.top, spent)]
        while paths:
            node, level, spent = paths.pop()
            if level == LEVELS:
                found.append(node)
                continue
            own = counts[level]
            if own in node:
                paths.append((node[own], level + 1, spent))
            if spent < 2:
                other = own - 1 if spent else own + 1
                if other in node:
                    paths.append((node[other], level + 1, spent + 1))
        return found


def branches(counts: Counts, full: set[Counts]) -> Iterator[tuple[Counts, int]]:
    """Branches that the search for a word reaches, and what it has spent; its own comes first."""
    paths = [((), 0)]
    while paths:
        branch, spent = paths.pop()
        if branch not in full:
            yield branch, spent
            continue
        own = counts[len(branch)]
        if spent == 0 or spent == 1 and own:
            paths.append(((*branch, own - 1 if spent else own + 1), spent + 1))
        paths.append(((*branch, own), spent))


def near_pairs(words: list[str], spent: np.ndarray, top: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of near words in one branch, in blocks, as positions in ``words``.

    Words whose search has spent nothing are stored in the branch; each pair
    has one of them.
    """
    groups: dict[tuple[Counts, int], list[int]] = {}
    for i, (word, used) in enumerate(zip(words, spent.tolist())):
        groups.setdefault((letter_counts(word), used), []).append(i)
    members = np.concatenate([*groups.values(), np.zeros(0, int)]).astype(int)
    size = np.array(list(map(len, groups.values())), int)
    start = np.cumsum(size) - size
    keys = list(groups)
    stored = [i for i, (_, used) in enumerate(keys) if used == 0]
    trie, table = Trie([keys[i][0] for i in stored], top), Words(words)
    left, right, held = [], [], 0

    def compared() -> tuple[np.ndarray, np.ndarray]:
        """Near ones among all pairs between the groups of ``left`` and ``right``."""
        a, b = np.array(left, int), np.array(right, int)
        pairs = size[a] * size[b]
        place = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        one, other = np.divmod(place, np.repeat(size[b], pairs))
        one, other = members[np.repeat(start[a], pairs) + one], members[np.repeat(start[b], pairs) + other]
        once = (one < other) | np.repeat(a != b, pairs)
        one, other = one[once], other[once]
        near = table.one_edit_apart(one, other)
        return one[near], other[near]

    for i, (counts, used) in enumerate(keys):
        for leaf in trie.reached(counts, used):
            j = stored[leaf]
            rows = max(1, PAIRS // int(size[j]))
            if size[i] > rows:  # a large group meets a large leaf: compare it part by part
                for first in range(0, int(size[i]), rows):
                    part = members[start[i] + first:start[i] + min(first + rows, size[i])]
                    one = np.repeat(part, size[j])
                    other = np.tile(members[start[j]:start[j] + size[j]], len(part))
                    once = (one < other) | (i != j)
                    near = table.one_edit_apart(one[once], other[once])
                    yield one[once][near], other[once][near]
                continue
            left.append(i)
            right.append(j)
            held += int(size[i] * size[j])
            if held >= PAIRS:
                yield compared()
                left, right, held = [], [], 0
    if left:
        yield compared()


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word`` with its ``n``: ``n_near`` and ``best``.

    ``best`` is the near word of largest n (the first in code-point order among
    equals) as a struct of ``less``, its n with a minus sign, and ``word``;
    null without a near word.
    """
    def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array([letter_counts(w) for w in batch.column(0).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([counts], names=["counts"])

    # branches with more words than a task should hold; there are few, whatever the vocabulary
    sizes = words.select("word").mapInArrow(count_letters, "counts array<int>").groupBy("counts").count()
    depth = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("depth")
    crowded = (sizes.select("counts", "count", depth).groupBy(F.slice("counts", 1, F.col("depth")).alias("branch"))
               .agg(F.sum("count").alias("words")).where(F.col("words") > BRANCH))
    full = {tuple(row.branch) for row in crowded.select("branch").collect()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(" ".join(map(str, branch)), word, n, spent) for word, n in zip(*(c.to_pylist() for c in batch.columns))
                    for branch, spent in branches(letter_counts(word), full)]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int32()))],
                                             names=["branch", "word", "n", "spent"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)  # the best near word comes first
        n_near, best = np.zeros(len(rows), int), np.full(len(rows), len(rows))
        for a, b in near_pairs(rows["word"].tolist(), rows["spent"].to_numpy(), len(rows["branch"][0].split())):
            for one, other in ((a, b), (b, a)):
                n_near += np.bincount(one, minlength=len(rows))
                np.minimum.at(best, one, other)
        has = n_near > 0
        result = rows[["word", "n"]].assign(n_near=n_near, less=pd.array([None] * len(rows), "Int64"), best=None)
        result.loc[has, "less"] = -rows["n"].to_numpy()[best[has]]
        result.loc[has, "best"] = rows["word"].to_numpy()[best[has]]
        return result[has | (rows["spent"] == 0)]

    sent = words.select("word", "n").mapInArrow(send, "branch string, word string, n long, spent int")
    found = sent.groupBy("branch").applyInPandas(search, "word string, n long, n_near long, less long, best string")
    best = F.when(F.col("best").isNotNull(), F.struct("less", F.col("best").alias("word")))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(best).alias("best"))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Groups the spellings of a corpus around their usual forms.

    ``words`` has one row per occurrence in ``word``. Words of at least
    ``least_length`` characters and ``least_count`` occurrences ``n`` are
    compared. The ``form`` of a word is its near word of largest n, ``form_n``,
    if that is at least ``ratio`` times its own; else null. ``root`` follows
    forms to the last one and is the word itself if it has none; ``n_near``
    counts near words. Null words are ignored; an empty table gives no rows.
    """
    counted = written(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                      .where(F.col("n") >= least_count), "words")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    near = written(near_words(counted).select("word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"),
                                              F.when(is_form, -F.col("best.less")).alias("form_n")), "near-words")
    # each form is at least ``ratio`` times as frequent as its word, so chains are short; every round doubles the reach
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    steps = np.log(near.agg(F.max("n")).first()[0] or 1) / np.log(max(ratio, 2))
    for _ in range(int(np.ceil(np.log2(steps + 1)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root")), "roots")
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
