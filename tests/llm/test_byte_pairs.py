"""Byte-level BPE against the tiktoken library, and the round trip back to bytes."""

from __future__ import annotations

import os
import random

import pytest

from kestrel.llm.byte_pairs import byte_pairs, with_decoded_bytes, with_token_ids
from kestrel.llm.jobs import token_round_trip
from kestrel.llm.tokens import BYTE_LEVEL_SPLIT


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    import tiktoken

    return tiktoken.Encoding("test", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=byte_pairs(ranks_file).ranks, special_tokens={})


def test_ids_equal_the_library(ranks_file, library):
    draw = random.Random(7)
    parts = ["a", "b", "the", "ing", "'s", "'", " ", "  ", "\n", "\t", "\x85", "1", "12", "#", "=", "é", "漢", "😀", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 50))) for _ in range(3000)]
    texts += [f"a{chr(c)}1 {chr(c)} x" for c in range(0, 0x30000, 7) if not 0xD800 <= c < 0xE000]
    model = byte_pairs(ranks_file)
    for text, ids in zip(texts, model.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text), text
        assert model.decode(ids.tolist()) == text.encode()


def test_very_long_pieces(ranks_file, library):
    draw = random.Random(8)
    texts = ["a" * 50_000, "=" * 9_999, " " * 5_000 + "x", "".join(draw.choices("abcdehinorst", k=80_000))]
    for text, ids in zip(texts, byte_pairs(ranks_file).encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
    spaces = byte_pairs(ranks_file).encode([" " * 1_500_000 + "x"])[0].tolist()  # the library gives up on these
    assert byte_pairs(ranks_file).decode(spaces) == b" " * 1_500_000 + b"x"


def test_documents(documents, no_documents, ranks_file, library):
    decoded = with_decoded_bytes(with_token_ids(documents, ranks_file), ranks_file)
    assert decoded.columns == [*documents.columns, "token_ids", "decoded"]
    rows = decoded.collect()
    assert len(rows) == documents.count()
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert with_token_ids(no_documents, ranks_file).count() == 0


def test_digests(spark, documents, library, tmp_path):
    from hashlib import sha256

    documents.write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(tuple(r) for r in token_round_trip(spark, str(tmp_path)).where("doc_id is not null").collect())
    expected = []
    for row in documents.where("doc_id is not null").collect():
        ids = library.encode_ordinary(row.text or "")
        expected.append((row.doc_id, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         sha256((row.text or "").encode()).hexdigest()))
    assert found == sorted(expected)
