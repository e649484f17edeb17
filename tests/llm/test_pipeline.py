"""Pipeline stages keep what they should, with null texts, clashing columns and no rows at all."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up prose of which every third text is junk, labelled; one benchmark item."""
    out = tmp_path_factory.mktemp("corpus")
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    good = lambda: " ".join(rng.choices(words, k=60)).capitalize() + "."
    texts = ["### 123 %%% " * 20 + str(i) if i % 3 == 0 else good() for i in range(150)]
    texts += [texts[1], texts[2] + " " + texts[4], None, ""]
    rows = [(i, text, -1.0, f"row {i}", "key") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, _text string, _key string")
    docs.write.parquet(f"{out}/documents.parquet")
    labels = [(i, int(i % 3 != 0)) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(0, texts[4])], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return str(out)


def test_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r["doc_id"]: r for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        rows = docs.collect()
        assert all(r == before[r["doc_id"]] for r in rows)  # no column was changed
        kept[name] = {r["doc_id"] for r in rows}
    prose = {i for i in range(150) if i % 3}
    assert len(kept["quality classifier"] & prose) > 95 and not kept["quality classifier"] & set(range(0, 150, 3))
    assert 150 not in kept["near duplicates"]  # the copy of document 1
    assert kept["near duplicates"] - kept["benchmark decontamination"] == {4, 151}
    packed = corpus_pipeline.training_sequences(spark, docs, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == kept["benchmark decontamination"]


def test_stages_without_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 50 and {"sequence_id", "offset", "length"} <= set(packed.columns)
