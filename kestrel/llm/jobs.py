"""Corpus jobs: each applies one operator to the whole ``documents`` table.

Every job takes the session and a data folder holding ``<table>.parquet``,
and returns one DataFrame. Tokenizer files are looked up in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_pairs import with_decoded_bytes, with_token_ids
from kestrel.llm.containment import with_contained_items
from kestrel.llm.dedup import near_duplicate_groups, numbered_rows
from kestrel.llm.packing import pack_documents
from kestrel.llm.permutation import shuffled_shards
from kestrel.llm.labelled_contacts import KINDS
from kestrel.llm.personal_data import with_personal_data
from kestrel.llm.risk_control import apply_quality_rules
from kestrel.llm.scratch import new_folder
from kestrel.llm.site_quality import classify_sites
from kestrel.llm.token_counts import with_token_counts
from kestrel.llm.toxicity import score_toxicity
from kestrel.llm.training_order import write_training_order
from kestrel.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards whose row counts differ by at most one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = shuffled_shards(keys, ["doc_id", "text_crc32", "size"], shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 1024 tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), ["doc_id"])
    return packed.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length",
                         F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as binary shards in training order; returns the index of slots."""
    return write_training_order(read_table(spark, data_dir, "documents"), tokenizer_file(),
                                new_folder(spark, "training-order"))

def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its source's pages in its language."""
    scored = classify_sites(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ["source", "lang"])
    return scored.toDF("doc_id", "evidence", "site_rate", "quality", "kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by a similarity of at least 0.8 over pairs of words; the smallest id is kept."""
    rows = numbered_rows(read_table(spark, data_dir, "documents"), ["doc_id", "text"])
    groups = near_duplicate_groups(rows, width=2)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, with cutoffs proven per language."""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its five-word shingles there."""
    found = with_contained_items(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return (found.select("doc_id", F.explode("_items").alias("item"))
            .select("doc_id", "item.item_id", (F.col("item.shared") / F.col("item.size")).alias("containment")))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out for measuring it."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it has more than 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return with_token_counts(docs, tokenizer_file()).withColumn("over_limit", F.col("n_tokens") > 512)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = with_token_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    decoded = with_decoded_bytes(encoded.select("doc_id", "token_ids"), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the pattern matches."""
    found = with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("_spans", lambda s: ~s["kind"].startswith("likely_"))
    counts = [F.size(F.filter("_spans", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("_spans")).alias("spans"))
