"""The corpus pipeline, stage by stage and whole, on small made-up documents."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, kept_id long"
ITEM = "Seven green birds walk along the river, and nobody counts the stones below them."


def prose(seed, words=80):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghijklmnop", k=chosen.randint(2, 9))) for _ in range(words))


@pytest.fixture
def tables(spark, scratch):
    """Made-up documents, with copies, personal data, a benchmark item, nulls and repeated rows."""
    texts = {i: prose(i) for i in range(1, 31)}
    texts |= {40: texts[3], 41: texts[3], 50: f"{prose(50)} {ITEM} {prose(51)}", 60: None, 61: "", 62: "12 34 ...",
              70: prose(70) + " write to a.b@mail.example.org " + prose(71)}
    rows = [(i, t, "en" if i % 2 else None, (None, "b", "a")[i % 3], None, 0.5, 1) for i, t in texts.items()]
    rows += [rows[4], rows[4], (7, prose(700), None, None, None, None, None), (None, prose(800), None, "a", 3, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    return scratch


def test_stages(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    ids = Counter(r["doc_id"] for r in docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(tables, name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        if name == "language":
            ids -= Counter([60, 61, 62])
            assert docs.where("lang IS NULL").count() == 0
        elif name == "near_duplicates":
            ids -= Counter([40, 41, 5, 5])
        elif name == "decontamination":
            ids -= Counter([50])
        assert Counter(r["doc_id"] for r in docs.collect()) == ids, name
    text = docs.where("doc_id = 70").first()["text"]
    assert text == prose(70) + " write to [EMAIL] " + prose(71)
    assert docs.where("doc_id = 1").first()["text"] == prose(1)


def test_whole_pipeline(spark, tables):
    corpus = corpus_pipeline.run(spark, tables)
    rows = corpus.collect()
    assert rows and corpus.columns == [*corpus_pipeline.COLUMNS, "copies"]
    assert all(1 <= r["copies"] <= 3 for r in rows)
    assert len({(r["doc_id"], r["text"]) for r in rows}) == len(rows)


def test_empty_stages(spark, tables):
    empty = spark.read.parquet(os.path.join(tables, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0
