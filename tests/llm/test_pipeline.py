"""The whole pipeline on documents with odd rows, planted junk, copies, leaks and personal data."""

from __future__ import annotations

import random

import corpus_pipeline
from kestrel.llm.scratch import new_folder, written


def test_stages_drop_what_they_should_and_keep_the_rest(spark, documents, texts):
    folder, draw = new_folder(spark, "tables"), random.Random(1)
    spark.createDataFrame([(1, " ".join(texts[6].split(" ")[:28]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    contact = (100, " ".join(str(draw.random()) for _ in range(30)).replace("0.", "w") + " mail me@host.org", "en", "s", 1, *["x"] * 7)
    docs = documents.union(spark.createDataFrame([contact, (101, texts[8] + ' more', *contact[2:])], documents.schema))
    docs.write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = written(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert 6 not in kept and kept[100].endswith("mail <EMAIL>")
    assert {0, 1, 2, 7, 8, 9, 10, 11} <= set(kept) and not {18, 19, 101} & set(kept)
    assert corpus_pipeline.run(spark, folder).count() >= len(kept)
