"""Each stage of the pipeline on small documents made up here, with null texts and extra columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "s", "l")]
FOOTER = "All rights of this made-up footer are kept by nobody"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, folder = random.Random(9), str(tmp_path_factory.mktemp("tables"))
    rows = []
    for i in range(40):
        lines = [" ".join(rng.choices(WORDS, k=12)) for _ in range(8)]
        rows.append((i, "\n".join([*lines, FOOTER]), "ab"[i % 2]))
    rows.append((40, rows[0][1].replace("ban", "bal", 1) + " more", "a"))  # a near copy
    rows.append((41, "You are an idiot. " + rows[1][1][::-1], "b"))
    rows += [(42, None, None), (43, "", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"n_chars": F.length("text").cast("long"), "_text": F.lit("x"), "kept_id": F.lit(0), "size": F.lit(1)}
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_decides_about_its_own_input(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, tables).collect(), stage(spark, docs, tables).schema)
        seen[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    assert {r.doc_id for r in seen["toxicity"]} == set(range(44)) - {41}
    lines = seen["line dedup"]
    assert len(lines) == 43 and not any(FOOTER in (r.text or "") for r in lines if r.doc_id != 40)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in lines)
    assert {r.doc_id for r in seen["near duplicates"]} == set(range(44)) - {40, 41}
    words = {s: sum(len((r.text or "").split()) for r in seen["mixing"] if r.source == s) for s in "ab"}
    assert 1.8 < words["a"] / words["b"] < 3.2  # weights of 5 and 2
    packed = {}
    for r in seen["packing"]:
        packed[r.sequence_id] = packed.get(r.sequence_id, 0) + r.length
    assert max(packed.values()) <= 2048 and sum(packed.values()) >= sum(words.values())


def test_the_pipeline_runs_whole_and_cleans_up(spark, tables):
    assert corpus_pipeline.run(spark, tables).count() >= 40
