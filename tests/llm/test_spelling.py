"""Spelling groups against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kestrel.llm import spelling
from kestrel.llm.spelling import letter_runs, near_pairs, one_edit_apart, spelling_variants

import numpy as np


def is_near(a: str, b: str) -> bool:
    """One edit apart, by trying every edit."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return a in {b[:i] + b[i + 1:] for i in range(len(b))}


@pytest.fixture(scope="module")
def occurrences() -> list[str | None]:
    """Made-up words with misspelled copies, long words, and words that share all letters."""
    draw = random.Random(11)
    words = ["".join(draw.choices("etnaihrsodlcugméxÀ", k=draw.randint(6, 11))) for _ in range(150)]
    words += ["y" * 39 + "z" * n for n in range(5)] + ["abcdefgh", "abcdefhg", "hgfedcba"]
    result: list[str | None] = [None, ""]
    for word in words:
        result += [word] * draw.choice([1, 3, 40, 700])
        for _ in range(4):
            at = draw.randrange(len(word))
            result += [word[:at] + draw.choice(["", "e", "x", word[at] + "t"]) + word[at + 1:]] * draw.choice([1, 2, 5])
    return result


def expected(occurrences: list[str | None]) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(w for w in occurrences if w).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if v != w and is_near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def test_one_edit():
    assert one_edit_apart("word", "wrd") and one_edit_apart("word", "words") and one_edit_apart("word", "ward")
    assert not any(one_edit_apart("word", other) for other in ("word", "wodr", "wo", "swore"))


@pytest.mark.parametrize("branch", [50_000, 40])  # the second splits the trie into many branches
def test_groups_equal_all_pairs(spark, occurrences, monkeypatch, branch):
    monkeypatch.setattr(spelling, "BRANCH", branch)
    words = spark.createDataFrame([(w, "x") for w in occurrences], "word string, root string")
    rows = spelling_variants(words).collect()
    assert len(rows) == len({r.word for r in rows})
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected(occurrences)


def test_large_leaves_are_compared_in_parts(monkeypatch, occurrences):
    monkeypatch.setattr(spelling, "PAIRS", 7)
    words = sorted({w for w in occurrences if w})
    words += ["".join(random.Random(i).sample("abcdefgh", 8)) for i in range(60)]
    words = sorted(set(words))
    found = [tuple(sorted((words[i], words[j]))) for a, b in near_pairs(words, np.zeros(len(words), int), 0) for i, j in zip(a, b)]
    assert sorted(found) == sorted((a, b) for a in words for b in words if a < b and is_near(a, b))


def test_runs_and_empty_tables(spark, documents, no_documents):
    made = spark.createDataFrame([(1, "Naïve ÉCOLE, l'été x2y"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in letter_runs(made).collect()] == ["naïve", "École", "l", "été", "x", "y"]
    assert letter_runs(documents, least=3).count() > 0
    assert spelling_variants(letter_runs(no_documents)).count() == 0
