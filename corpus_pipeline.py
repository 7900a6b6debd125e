"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
written and read again as the next stage's ``docs``. The first four return
documents with their columns; the last returns packed token sequences.
Tables beside ``documents`` (``labels``, ``benchmark``) come from ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.containment import with_contained_items
from kestrel.llm.dedup import near_duplicate_groups, numbered_rows
from kestrel.llm.jobs import tokenizer_file
from kestrel.llm.packing import pack_documents
from kestrel.llm.personal_data import with_personal_data
from kestrel.llm.scratch import written
from kestrel.llm.site_quality import classify_sites
from kestrel.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Give a stage's result the columns of its input, whatever their names.

    Inside the stage, columns that no operator reads have neutral names, so
    they never clash with those that operators add.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        used = ("doc_id", "text", "lang", "source")
        inside = docs.toDF(*[c if c in used else f"extra_{i}" for i, c in enumerate(docs.columns)])
        return stage(spark, inside, data_dir).select(*inside.columns).toDF(*docs.columns)
    return run_stage


@keeps_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = classify_sites(docs, read_table(spark, data_dir, "labels"), ["source", "lang"], carry=tuple(docs.columns))
    return judged.where("_kept")


@keeps_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    rows = numbered_rows(docs, docs.columns)
    # the dropped ones are fewer and written alone, so that a join need not shuffle the texts while they are few
    dropped = written(near_duplicate_groups(rows).where("not first").select("_row"), "dropped-documents")
    return rows.join(dropped, "_row", "left_anti")


@keeps_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    searched = with_contained_items(docs, read_table(spark, data_dir, "benchmark"))
    return searched.where(F.size("_items") == 0)


@keeps_columns
def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return with_personal_data(docs, replace=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_file(), ["doc_id"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
