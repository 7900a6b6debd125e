"""Near-duplicate documents by MinHash bands and odd sketches.

Documents are sets of word shingles; documents with equal sets are one node.
MinHash samples are cut into bands, and nodes that agree in a whole band share
a bucket. An odd sketch folds a node's samples into a parity bitmap: the
number of bits in which two bitmaps differ estimates how similar the sets are,
precisely where they are very similar. Pairs that pass it are confirmed on the
full shingle sets.

A bucket may hold a large group, so its pairs are never all compared in full.
First every member meets a few central members. Links made so join nodes to
components, and only members that are still apart from their bucket's main
component are then compared, sketch by sketch, with blocks of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.scratch import Intermediate, small_batches, written
from kestrel.llm.words import mix, shingles, word_blocks

BANDS, BAND_ROWS = 40, 5  # a pair of similarity 0.8 shares a band but for one case in ten million
SAMPLES = BANDS * BAND_ROWS
SKETCH_WORDS = 8  # 64-bit words of an odd sketch
CENTERS = 8  # central members that each member of a bucket meets first
BLOCK = 256  # members of a bucket that one comparison task holds from each side
_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of the non-empty shingle sets that begin at ``at``."""
    bands = np.zeros((len(at), BANDS), np.uint64)
    bits = np.zeros((len(at), SKETCH_WORDS * 64), np.uint8)
    rows = np.arange(len(at))
    for i, factor in enumerate(_FACTORS):
        low = mix(np.minimum.reduceat(keys * factor, at) + np.uint64(i))
        bands[:, i // BAND_ROWS] = mix(bands[:, i // BAND_ROWS] + low)
        bits[rows, low % np.uint64(SKETCH_WORDS * 64)] ^= 1
    return bands, np.packbits(bits, axis=1).view(np.uint64)


def most_differing_bits(threshold: float, missed: float = 1e-7) -> int:
    """Bits in which sketches of two sets at the threshold differ at most, but for a share ``missed`` of such pairs.

    Every sample that differs flips two bits, so the bits that differ follow a
    walk with two steps for each of a binomial number of samples.
    """
    size = SKETCH_WORDS * 64
    odd = np.arange(size + 1)
    chance, total, share = (odd == 0).astype(float), np.zeros(size + 1), threshold ** SAMPLES
    for differing in range(SAMPLES + 1):
        total += share * chance
        share *= (SAMPLES - differing) / (differing + 1) * (1 - threshold) / threshold
        for _ in range(2):
            up, down = chance * (size - odd) / size, chance * odd / size
            chance = np.append(0, up[:-1]) + np.append(down[1:], 0)
    return int(np.argmax(np.cumsum(total[::-1])[::-1] <= missed)) - 1


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """``node`` and its sorted shingle set."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), fold_case=True):
                keys, at = shingles(block, width)
                sets = pa.LargeListArray.from_arrays(pa.array(at), pa.array(keys.view(np.int64))).cast(pa.list_(pa.int64()))
                ids = batch.column(0).slice(block.first_text, block.n_texts)
                yield pa.RecordBatch.from_arrays([ids, sets], names=["node", "set"])
    return texts.mapInArrow(build, "node long, set array<long>")


def _describe(texts: DataFrame, width: int) -> DataFrame:
    """Set size, set identity, band keys and odd sketch of every row."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(2), fold_case=True):
                keys, at = shingles(block, width)
                size = np.diff(at)
                full = np.flatnonzero(size)
                whole = np.zeros((block.n_texts, 2), np.uint64)
                bands, sketch = np.zeros((block.n_texts, BANDS), np.uint64), np.zeros((block.n_texts, SKETCH_WORDS), np.uint64)
                if len(full):
                    bands[full], sketch[full] = signatures(keys, at[full])
                    whole[full, 0], whole[full, 1] = np.add.reduceat(keys, at[full]), np.add.reduceat(mix(keys), at[full])

                def lists(values: np.ndarray) -> pa.Array:
                    ends = np.arange(block.n_texts + 1, dtype=np.int32) * values.shape[1]
                    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1).view(np.int64)))
                given = [c.slice(block.first_text, block.n_texts) for c in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays(
                    [*given, pa.array(size.astype(np.int64)), *[pa.array(np.ascontiguousarray(w).view(np.int64)) for w in whole.T],
                     lists(bands), lists(sketch)],
                    names=["_row", "doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])
    return texts.mapInArrow(build, "_row long, doc_id long, n_shingles long, set_a long, set_b long, "
                                   "bands array<long>, sketch array<long>")


def components(links: DataFrame, kept: Intermediate) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable over ``links`` (columns a and b).

    Alternates two steps on the links until they stop changing: each node's
    larger neighbours, then its smaller ones, are tied to its smallest one.
    Every connected group ends as a star around its root.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    stars = kept.written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(lowest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = large.join(lowest(large), "a")
        stars = kept.written(small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                        .select("x.*").where("a <> b").distinct(), "links")


def near_duplicate_groups(rows: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups of documents that are linked by a Jaccard similarity of at least ``threshold``.

    ``rows`` has a unique ``_row`` (long), ``doc_id`` and ``text`` and must be
    a written table, since it is read more than once. Returns for every row:
    ``_row``, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id of its group) and ``first``, true for one row of each group (of
    the smallest doc_id). A-Z are compared as a-z. Texts without words, null
    ones included, are groups of their own; rows that share a doc_id are
    separate documents; an empty table gives no rows.
    """
    small_batches(rows.sparkSession)
    kept = Intermediate(rows.sparkSession)
    texts = rows.select("_row", F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = kept.written(_describe(texts, width), "signatures")
    nodes = kept.written(described.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("_row").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")), "nodes")
    most_bits = most_differing_bits(threshold)

    spread = nodes.select("node", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = kept.written(spread.join(shared, "band"), "buckets")
    central = members.groupBy("node").agg(F.sum("members").alias("weight"))
    weighted = kept.written(members.join(central, "node"), "weighted-buckets")
    # written alone, so that a join with the texts can see how few they are and need not shuffle the texts
    compared = kept.written(weighted.select(F.col("node").alias("_row")).distinct(), "compared-nodes")
    sets = kept.written(_sets(texts.join(compared, "_row", "left_semi")
                         .select("_row", "text"), width), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        a = sets.select(F.col("node").alias("a"), F.col("set").alias("set_of_a"))
        b = sets.select(F.col("node").alias("b"), F.col("set").alias("set_of_b"))
        both = F.size(F.array_intersect("set_of_a", "set_of_b")).cast("long")
        union = F.size("set_of_a") + F.size("set_of_b") - both
        return pairs.join(a, "a").join(b, "b").where(both * 1_000_000 >= union * round(threshold * 1_000_000)).select("a", "b")

    # every member of a bucket meets its central members, at most one from each of CENTERS parts,
    # and each of them once however many buckets they share
    heads = (weighted.groupBy("band", F.pmod(F.xxhash64("node"), F.lit(CENTERS)).alias("part"))
             .agg(F.max(F.struct("weight", "node", (F.col("members") == 2).alias("only"))).alias("head"))
             .groupBy("band").agg(F.collect_list("head").alias("heads")))
    met = weighted.join(heads, "band").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("heads"))).alias("heads"))
    sketches = nodes.select("node", "sketch", "size")
    differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("head_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    near = (met.join(sketches, "node").select("node", "sketch", "size", F.explode("heads").alias("_head"))
            .select("node", "sketch", "size", F.col("_head.node").alias("head"), "_head.weight", "_head.only").where("node <> head")
            .join(sketches.toDF("head", "head_sketch", "head_size"), "head")
            .where(F.least("size", "head_size") >= threshold * F.greatest("size", "head_size"))
            .withColumn("bits", differing).where(F.col("bits") <= most_bits))
    # the closest and the most central of them tie a node to its group; buckets of two are settled here
    ties = near.groupBy("node").agg(F.array_union(
        F.collect_set(F.when(F.col("only"), F.col("head"))),
        F.array(F.min_by("head", F.struct("bits", "head")), F.max_by("head", F.struct("weight", "head")))).alias("heads"))
    pairs = (ties.select("node", F.explode("heads").alias("head"))
             .select(F.greatest("node", "head").alias("a"), F.least("node", "head").alias("b")).distinct())
    links = kept.written(confirmed(pairs), "links")
    roots = components(links, kept)

    # members still apart from their bucket's main component are compared with all others there
    placed = weighted.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = (placed.groupBy("band").agg(F.max_by("root", F.struct("weight", "node")).alias("main"),
                                        F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low <> high").select("band", "main"))
    open_members = kept.written(placed.where("members > 2").join(split, "band")
                           .join(nodes.select("node", "bands", "sketch"), "node"), "open-buckets")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own, every = F.pmod(F.xxhash64("node"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    columns = ["band", "node", "root", "bands", "sketch"]
    apart = open_members.where("root <> main").select(*columns, own.alias("x"), every.alias("y"))
    others = open_members.join(apart.select("band", "x").distinct(), "band").select(*columns, "x", own.alias("y")).toDF(*[f"other_{c}" for c in [*columns, "x", "y"]])

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            band = left["band"].iloc[0]
            theirs, roots_there = np.stack(right["other_sketch"]).view(np.uint64), right["other_root"].to_numpy()
            bands_there, ids = np.stack(right["other_bands"]), right["other_node"].to_numpy()
            for node, root, bands, sketch in zip(left["node"], left["root"], left["bands"], left["sketch"]):
                bits = np.bitwise_count(theirs ^ np.asarray(sketch).view(np.uint64)).sum(1)
                close = np.flatnonzero((bits <= most_bits) & (roots_there != root))
                # a pair that shares several buckets is compared in the first one alone
                once = bands[(bands_there[close] == bands).argmax(1)] == band
                found += [(max(node, o), min(node, o)) for o in ids[close[once]]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    if not open_members.isEmpty():
        late = (apart.groupBy("band", "x", "y").cogroup(others.groupBy("other_band", "other_x", "other_y"))
                .applyInPandas(compare, "a long, b long").distinct())
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(confirmed(late)), kept)

    grouped = (described.join(nodes.select("set_a", "set_b", "node"), ["set_a", "set_b"], "left")
               .join(roots, "node", "left")
               .select("_row", "doc_id", "n_shingles",
                       F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).otherwise(F.col("_row")).alias("root")))
    grouped = written(grouped, "groups")
    kept.delete()
    named = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).getField("_row").alias("_first"))
    return grouped.join(named, "root").select("_row", "doc_id", "n_shingles", "component_id",
                                              (F.col("_row") == F.col("_first")).alias("first"))


def numbered_rows(docs: DataFrame, columns: list[str]) -> DataFrame:
    """A written copy of some columns with a unique ``_row``."""
    return written(docs.select(*columns, F.monotonically_increasing_id().alias("_row")), "numbered-documents")
