"""Each corpus operator against a brute-force version, a round trip or held-out labels."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import dedup, permutation, risk_control, toxicity, training_order
from kestrel.llm.containment import with_contained_items
from kestrel.llm.packing import pack_documents
from kestrel.llm.personal_data import Tagger, find_spans, labelled_sentences, pattern_spans, replace_spans, tagger
from kestrel.llm.scratch import new_folder
from kestrel.llm.site_quality import classify_sites
from kestrel.llm.text_stats import COUNTS, text_counts
from kestrel.llm.token_counts import count_tokens, with_token_counts
from kestrel.llm.words import word_blocks

WORD = r"[^\x20\x09-\x0D]+"


def library_ids(path: str, text: str) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 1000])
def test_permutation_is_a_reversible_shuffle(size):
    places = permutation.permute(np.arange(size), size, seed=5)
    assert sorted(places) == list(range(size))
    assert (permutation.permute(places, size, 5, backwards=True) == np.arange(size)).all()


def test_shards_are_even_gapless_and_reproducible(documents, no_documents):
    keys = documents.select("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("crc"))
    first, second = (permutation.shuffled_shards(d, ["doc_id", "crc"], 4).collect() for d in (keys, keys.repartition(5)))
    assert sorted(map(str, first)) == sorted(map(str, second)) and len(first) == documents.count()
    slots = [sorted(r.slot for r in first if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert permutation.shuffled_shards(no_documents.select("doc_id"), ["doc_id"], 4).count() == 0


def test_packed_pieces_rebuild_every_document(documents, no_documents, texts, tokenizer):
    rows = pack_documents(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer, ["doc_id", "length"][:1], capacity=256).collect()
    for doc, group in itertools.groupby(sorted(rows, key=lambda r: (r.doc_id, r.piece)), lambda r: r.doc_id):
        group = list(group)
        ids = np.frombuffer(b"".join(bytes(r.tokens) for r in group), "<u4").tolist()
        assert ids in [[*library_ids(tokenizer, t or ""), 2] for t in (texts[doc], texts[4])]
        assert all(r.length == 256 for r in group[1:]) and [r.start for r in group] == list(np.cumsum([0, *[r.length for r in group]])[:-1])
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 256
    assert pack_documents(no_documents, tokenizer, ["doc_id"]).count() == 0


def test_training_order_is_read_back_from_any_slot(spark, documents, no_documents, tokenizer):
    folder = new_folder(spark, "order")
    index = {r.slot: r for r in training_order.write_training_order(documents, tokenizer, folder, length=64, per_shard=50).collect()}
    assert sorted(index) == list(range(len(index)))
    for first, count in ((0, 3), (45, 10), (len(index) - 2, 2)):
        read = training_order.read_slots(spark, folder, first, count, length=64, per_shard=50).withColumn("crc", F.crc32("tokens")).collect()
        assert {r.slot: r.crc for r in read} == {s: index[s].ids_crc32 for s in range(first, first + count)}
    assert training_order.write_training_order(no_documents, tokenizer, new_folder(spark, "order")).count() == 0


def test_counts_equal_a_plain_version(documents):
    def plain(text: str) -> list[int]:
        words = re.findall(WORD, text)
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        windows: dict = {}
        for i in range(len(words) - 4):
            windows.setdefault(tuple(words[i:i + 5]), []).append(i)
        repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(re.findall("[A-Z]", text)),
                len(set(words)), len(lines), len(lines) - len(set(lines)), len(repeated)]
    draw = random.Random(1)
    noise = [(i, "".join(draw.choice("ab \nA#é\t") for _ in range(draw.randint(0, 90)))) for i in range(800)]
    rows = documents.select("doc_id", "text").union(documents.sparkSession.createDataFrame(noise, "doc_id long, text string"))
    for row in text_counts(rows, ["text"]).collect():
        assert [row._counts[n] for n in COUNTS] == plain(row.text or "")


def test_cutoffs_need_enough_good_documents():
    assert risk_control.rejects_less_than(0.01, 0, 299, 0.05) and not risk_control.rejects_less_than(0.01, 0, 298, 0.05)
    assert risk_control.strictest_cutoff([0, 1, 2, 400], 2000, 0.01, 0.01) == 2
    assert risk_control.strictest_cutoff([0, 0], 10, 0.01, 0.05) is None


def test_quality_rules_and_sites_reject_junk_alone(spark, documents, no_documents):
    draw = random.Random(2)
    good = [" ".join(str(draw.randint(100, 999)).translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(60)) for _ in range(4000)]
    rows = [(i, t if i % 5 else t.replace(" ", "### "), "en", "a" if i % 7 else "b") for i, t in enumerate(good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 4000)] + [(None, 1), (1, None)], "doc_id long, quality int")
    for judged, kept in ((risk_control.apply_quality_rules(docs, labels), "kept"),
                         (classify_sites(docs, labels.where("doc_id % 2 = 0"), ["source", "lang"]), "_kept")):
        assert {(r.doc_id % 5 > 0, r[kept]) for r in judged.select("doc_id", kept).collect()} == {(True, True), (False, False)}
    assert classify_sites(documents, labels.limit(0), ["source"]).where("_kept").count() == documents.count()
    assert risk_control.apply_quality_rules(documents, labels).count() == documents.count()
    assert classify_sites(no_documents, labels, ["source"]).count() == risk_control.apply_quality_rules(no_documents, labels).count() == 0


def test_languages_with_few_labels_have_quality_rules(spark):
    """500 good documents prove a language's own cutoff; one with 20 takes the pooled one."""
    good, junk = " ".join(f"word{i}" for i in range(20)), " ".join(f"#word{i}#" for i in range(20))
    rows = [(i, good, "en" if i < 500 else "fi") for i in range(520)] + [(1000, junk, "en"), (1001, junk, "fi"), (1002, junk, "is")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(520)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in risk_control.apply_quality_rules(docs, labels).collect()}
    assert all(kept[i] == (i < 1000) for i in kept)


def test_groups_equal_all_pairs(documents, no_documents):
    rows = dedup.numbered_rows(documents, ["doc_id", "text"])
    found = dedup.near_duplicate_groups(rows, width=2).collect()
    given = rows.collect()
    sets = {r._row: shingle_set(r.text, 2) for r in given}
    parent = {r: r for r in sets}

    def top(x):
        return x if parent[x] == x else top(parent[x])
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            parent[top(a)] = top(b)
    ids: dict = {}
    for r in given:
        ids.setdefault(top(r._row), []).append(r.doc_id)
    smallest = {k: min((i for i in v if i is not None), default=None) for k, v in ids.items()}
    assert {r._row: (r.n_shingles, r.component_id) for r in found} == {r: (len(s), smallest[top(r)]) for r, s in sets.items()}
    assert sum(r.first for r in found) == len(ids)
    assert dedup.near_duplicate_groups(dedup.numbered_rows(no_documents, ["doc_id", "text"])).count() == 0


def test_a_large_group_of_near_copies_is_found_whole(spark):
    draw = random.Random(8)
    base = [str(draw.randint(0, 10**6)) for _ in range(200)]
    rows = [(i, " ".join(w if draw.random() > 0.0004 * (i % 60) else f"x{i}" for w in base)) for i in range(700)]
    given = dedup.numbered_rows(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id", "text"])
    sets = [shingle_set(t, 2) for _, t in rows]
    reached, open_ = {0}, [0]
    while open_:
        a = sets[open_.pop()]
        new = [i for i, s in enumerate(sets) if i not in reached and 100 * len(a & s) >= 80 * len(a | s)]
        reached.update(new)
        open_ += new
    found = dedup.near_duplicate_groups(given, width=2).where("component_id = 0").collect()
    assert {r.doc_id for r in found} == reached


def test_items_are_found_inside_long_documents(spark, documents, no_documents, texts):
    long = texts[-1].split(" ")
    items = [(1, " ".join(long[4000:4040])), (2, "nothing like this is in any of the texts at all"), (3, "Two WORDS"), (4, None), (5, ""),
             (6, " ".join([*long[100:130], "other", "words"])), (7, " ".join(long[200:210] + ["x"] * 20))]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = {(str(r.doc_id), i) for r in documents.collect() for i, t in items
            if shingle_set(t, 5) and len(shingle_set(t, 5) & shingle_set(r.text, 5)) >= 0.8 * len(shingle_set(t, 5))}
    found = with_contained_items(documents, table)
    assert {(str(r.doc_id), r.item.item_id) for r in found.select("doc_id", F.explode("_items").alias("item")).collect()} == want
    assert len(want) == 3 and found.count() == documents.count()
    assert with_contained_items(no_documents, table).count() == with_contained_items(documents, table.limit(0)).where("size(_items) > 0").count() == 0


def test_token_counts_equal_the_tokenizer(documents, no_documents, tokenizer):
    draw = random.Random(3)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "a", "B", "12", "²", "é", "漢", "😀", "!", " ", "<|endoftext|>", "the", "ing", "'t", "zq"]
    noise = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(1500)]
    assert count_tokens(noise, tokenizer).tolist() == [len(library_ids(tokenizer, t)) for t in noise[:40]] + count_tokens(noise[40:], tokenizer).tolist()
    rows = with_token_counts(documents.select("doc_id", "n_tokens", "text", F.col("text").alias("copy")), tokenizer).collect()
    assert all(r.n_tokens == len(library_ids(tokenizer, r.copy or "")) for r in rows) and len(rows) == documents.count()
    assert with_token_counts(no_documents, tokenizer).count() == 0


def test_subsequence_kernel_equals_enumeration():
    def plain(s: bytes, t: bytes) -> float:
        total = 0.0
        for a in itertools.combinations(range(len(s)), toxicity.LENGTH):
            for b in itertools.combinations(range(len(t)), toxicity.LENGTH):
                near = max(*np.diff(a), *np.diff(b)) <= toxicity.REACH
                total += near * all(s[i] == t[j] for i, j in zip(a, b)) * toxicity.DECAY ** (a[-1] - a[0] + b[-1] - b[0] - 6)
        return total
    for s, t in ((b"dullard", b"d-ull-ard"), (b"abab", b"ababab"), (b"dolt", b"dxoxxlt"), (b"none", b"here")):
        codes = [np.frombuffer(x.ljust(12, b"\0"), np.uint8)[None] for x in (s, t)]
        assert toxicity.kernel(*codes)[0] == pytest.approx(plain(s, t), rel=1e-5)


def test_insults_are_found_with_inserted_letters(spark, documents, no_documents):
    """The insults are invented words, so the test needs no real ones."""
    draw, insults = random.Random(6), ["grubnak", "zwelpig", "fomdrick"]
    words = ["".join(draw.choice(["ta", "re", "mon", "li", "so"]) for _ in range(3)) for _ in range(3000)]
    rows = []
    for i in range(1200):
        text = [draw.choice(words) for _ in range(40)]
        if i % 4 == 0:
            text.insert(9, draw.choice(insults))
        rows.append((i, " ".join(text)))
    hidden = [(2000, "taremon gru-b-nak lisota"), (2001, "taremon zwelxpig lisota"), (2002, "taremon lisota sorere"), (2003, "so f o m d r i c k ta")]
    docs = spark.createDataFrame(rows + hidden, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, F.coalesce(F.col("doc_id") % 5, F.lit(1)) != 0).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(0, 1200, 5)]
    assert np.mean(right) > 0.98
    assert scores[2000] > 0.5 and scores[2001] > 0.5 and scores[2003] > 0.5 and scores[2002] < 0.5
    assert toxicity.score_toxicity(documents, labels.limit(0), F.lit(True)).count() == documents.count()
    assert toxicity.score_toxicity(no_documents, labels, F.lit(True)).count() == 0


def test_copies_of_one_toxic_text_do_not_hide_other_insults(spark):
    """All words are made up; a third of the toxic texts are near copies of one with many rare words."""
    draw = random.Random(8)
    words = ["".join(draw.choice(["ta", "re", "mon", "li", "so"]) for _ in range(3)) for _ in range(3000)]
    rare = ["".join(draw.choice("bcdfghjkpqvwxz") for _ in range(9)) for _ in range(300)]
    insults = ["".join(draw.choice("bcdfghjkpqvwxz") for _ in range(7)) for _ in range(60)]
    texts = [([draw.choice(words) for _ in range(40)] + [insults[i % 60]] * (i < 240), int(i < 240)) for i in range(960)]
    texts += [([*rare, draw.choice(words)], 1) for _ in range(120)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, (t, _) in enumerate(texts)] + [(5000 + i, f"taremon {w} lisota") for i, w in enumerate(insults)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(texts)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()}
    assert all(scores[5000 + i] > 0.5 for i in range(60))


def test_letters_written_apart_are_read_within_their_text():
    """The insults are invented words."""
    marks = toxicity.Landmarks([b"grubnak", "жлобик".encode()])
    texts = ["lisota a", "g r u b n a k lisota", "ж л о б и к", "g r u", "b n a k"]
    best = np.concatenate([marks.best(b) for b in word_blocks(pa.array(texts), fold_case=True)])
    assert min(best[1, 0], best[2, 1]) > 0.999 and not best[0].any() and best[3, 0] == 0 and best[4, 0] < 0.5


def test_patterns_equal_plain_searches_and_the_tagger_adds_other_forms():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choice("aA129.@+- _é\n") for _ in range(draw.randint(0, 50)))
        want = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text)
                if k == "email" or all(int(x) <= 255 for x in m[0].split("."))]
        assert [s for s in pattern_spans(text) if s[0] in plain] == want
    text = "write to jo [at] host.org or call 555-123-4567 now"  # invented contacts
    assert replace_spans(text, find_spans([text], tagger())[0]) == "write to <EMAIL> or call <PHONE> now"
    held_out = labelled_sentences(700)[600:]
    model: Tagger = tagger()
    right = []
    for text, spans in held_out:
        words = [m.span() for m in re.finditer(WORD, text)]
        right += [bool(t) == any(a < e and b > s for _, s, e in spans) for (a, b), t in zip(words, model.tag([(text, words)])[0])]
    assert np.mean(right) > 0.97
