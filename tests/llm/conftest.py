"""Small made-up documents with every odd case, and the labels that go with them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("n_chars", T.LongType()),
                          # columns whose names the operators use themselves
                          *[T.StructField(n, T.StringType()) for n in ("slot", "length", "n_tokens", "_items", "_spans", "size", "node")]])


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choice(["ta", "re", "mon", "li", "so", "ku"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    draw = random.Random(4)
    base = [prose(draw, draw.randint(30, 120)) for _ in range(12)]
    near = [" ".join(w if draw.random() > 0.02 else "changed" for w in base[0].split(" ")) for _ in range(6)]
    return [*base, *near, base[1], base[1], None, "", " \n\t ", "word", "two words", "é漢字 😀 naïve\nline\nline", prose(draw, 9000)]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """One row repeated as a whole, one id on two texts, one null id, and a null in every other column."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[2], (3, texts[4], "en", "s1", 5), (None, texts[5], None, None, None)]
    return spark.createDataFrame([(*r, *["x"] * 7) for r in rows], DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
