"""The stages on a small folder.  Mail addresses in it are made up for the test."""

import os
import random

import corpus_pipeline
import pytest

from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    words = "house garden river walking quickly green mountain idea letter window bridge market".split() + "the of and to in".split()
    text = lambda n: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    item = " ".join(f"item{i}" for i in range(30))
    texts = [text(rng.randint(60, 150)) for _ in range(120)]
    texts[10] = texts[3]
    texts[11] = item + " " + texts[11]
    texts[12] += " write to ann11@mail1.example.com"
    texts[13] = " ".join(w.upper() + "!!" for w in texts[13].split())
    for i in range(100, 120):
        texts[i] = " ".join(w.upper() + "!!" for w in texts[i].split())
    path = str(tmp_path_factory.mktemp("folder"))
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in range(20, 120)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        new = corpus_pipeline.stored(stage(spark, docs, folder), "test_stage")
        if name != "tokens":
            assert new.columns == docs.columns and new.dtypes == docs.dtypes
        docs, kept[name] = new, {r.doc_id for r in new.select("doc_id").collect()}
        if name == "privacy":
            changed = docs.where("doc_id = 12").first()
            assert changed.text.endswith("write to <email>") and changed.n_chars == len(changed.text)
    assert kept["quality"] == set(range(100)) - {13}
    assert kept["near_duplicates"] == kept["quality"] - {10}
    assert kept["decontamination"] == kept["near_duplicates"] - {11}
    assert kept["privacy"] == kept["tokens"] == kept["decontamination"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_stages_take_odd_and_empty_tables(spark, folder):
    odd = spark.createDataFrame([(None, None, None), (1, "", 1), (1, "", 1), (2, "word " * 20000, 2)], "doc_id bigint, text string, score int")
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, folder).count() <= docs.count()
