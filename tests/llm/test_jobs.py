"""Every corpus job on small documents with odd rows, column by column against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from kestrel.llm import jobs
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def ids(texts, tokenizer) -> dict[int, list[int]]:
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    return {i: library.encode(text or "", add_special_tokens=False).ids for i, text in texts.items()}


def test_document_shards(spark, folder, texts):
    rows = jobs.document_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    shards = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, crc32(data), "rows", None)
        shards[r.shard].append(r.slot)
    assert set(shards) == set(range(min(40, len(rows)))) and all(sorted(s) == list(range(len(s))) for s in shards.values())
    sizes = list(map(len, shards.values()))
    assert max(sizes) - min(sizes) <= 1


def test_packed_sequences(spark, folder, ids):
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert documents.keys() == ids.keys()
    for i, pieces in documents.items():
        whole, at = [*ids[i], 2], 0
        for place, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            part = whole[at:at + r.length]
            assert (r.piece, r.start, r.ids_crc32) == (place, at, crc32(np.array(part, "<u4").tobytes()))
            at += r.length
        assert at == len(whole) and (len(pieces) == 1 or len(whole) > 1024) and len(pieces) == -(-len(whole) // 1024)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_token_counts(spark, folder, texts, ids):
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.token_counts(spark, folder).collect()}
    assert found == {i: (len((texts[i] or "").encode()), len(x), len(x) > 512) for i, x in ids.items()}


def test_training_order(spark, folder, ids):
    """Every sequence holds its documents' tokens, one document after the other."""
    rows = jobs.training_order(spark, folder).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    assert Counter(i for r in rows for i in set(r.doc_ids)).keys() == ids.keys()
    assert sum(r.n_tokens for r in rows) == sum(len(x) + 1 for x in ids.values())


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits: str) -> bool:
        total = 0
        for place, digit in enumerate(reversed(digits)):
            value = int(digit) * (1 + place % 2)
            total += value - 9 if value > 9 else value
        return total % 10 == 0

    def digits(value: str) -> str:
        return "".join(c for c in value if c in "0123456789")
    checks = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
              ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
              ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
              ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, keep in checks for m in re.finditer(pattern, text) if keep(m[0])]


def test_personal_data(spark, folder, texts):
    kinds = ("email", "ip", "card", "phone")
    rows = jobs.personal_data(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        expected = plain_spans(texts[r.doc_id] or "")
        joined = ",".join(":".join(map(str, span)) for span in expected)
        assert r.base_sha256 == sha256(joined.encode()).hexdigest() and r.spans.startswith(joined)
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(span[0] == kind for span in expected) for kind in kinds]


def test_quality_rules(spark, folder, texts):
    for r in jobs.quality_rules(spark, folder).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_near_duplicates(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i
    order = sorted(sets)
    for n, a in enumerate(order):
        for b in order[n + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicates(spark, folder).collect()}
    assert found == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_scores(spark, folder, texts):
    for r in jobs.toxicity(spark, folder).collect():
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1
    assert {r.doc_id for r in jobs.site_quality(spark, folder).collect()} == texts.keys()
    assert {r.doc_id for r in jobs.benchmark_leaks(spark, folder).collect()} <= texts.keys()
