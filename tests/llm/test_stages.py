"""Pipeline stages keep the columns they are given, and the whole pipeline runs."""

import os
import random

import pytest

import corpus_pipeline
from tillroll.llm import decontaminate, lines, mixing, near_duplicates, quality

CLASHING = ["hits", "repeat", "kept_id", "id", "rest", "told", "n_words"]
JUNK = ["$$$", "***", "click", "win!!!", "###", "%%%", "now>>>"]
PASSAGE = "which of these ten words stands in the benchmark item once"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents, good ones and junk, with a copy, a benchmark passage and odd rows."""
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    words = [f"word{k}" for k in range(400)]
    rows = []
    for k in range(240):
        text = " ".join(rng.choices(words, k=60)) if k % 4 else " ".join(rng.choices(JUNK, k=60))
        rows.append((k, text, f"s{k % 3}"))
    rows += [(500, rows[1][1], "s1"), (501, rows[2][1] + " " + PASSAGE, "s1"), (502, None, None), (503, "", "s0")]
    docs = spark.createDataFrame([(*r, *(f"{c}{r[0]}" for c in CLASHING)) for r in rows],
                                 "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING))
    tables = {"documents": docs, "benchmark": spark.createDataFrame([("b1", PASSAGE)], "item_id string, text string"),
              "labels": spark.createDataFrame([(r[0], int(r[0] % 4 > 0), 0) for r in rows[:240]],
                                              "doc_id long, quality int, toxic int")}
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, {r[0]: r for r in rows}


@pytest.mark.parametrize("stage", [quality.keep_good, lines.without_shared_lines, near_duplicates.without_near_duplicates,
                                   decontaminate.without_benchmark, mixing.mixed_corpus])
def test_stages_leave_other_columns_alone(spark, corpus, stage):
    folder, rows = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns + (["copies"] if stage is mixing.mixed_corpus else [])
    found = out.collect()
    assert found and all(r[c] == f"{c}{r.doc_id}" and r.source == rows[r.doc_id][2] for r in found for c in CLASHING)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_mix_takes_repeated_rows_once(spark):
    docs = spark.createDataFrame([(1, "a b c", "s"), (1, "a b c", "s"), (2, "d e f", "s")], "doc_id long, text string, source string")
    assert sorted(r.doc_id for r in mixing.mixed_corpus(spark, docs, "").collect()) == [1, 2]


def test_pipeline(spark, corpus):
    """Junk, the copy and the document with the passage go. Clean documents stay, but
    for those that the mix leaves out of sources with too small a share."""
    folder, rows = corpus
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {k for k in range(240) if k % 4}
    assert {k for k in clean if k % 3 == 0} <= kept <= clean | {502, 503}
