"""Quality and toxicity scores on held-out rows, and nearest vectors against brute force."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import labelled, neighbours, quality, toxicity
from tillroll.sources.tables import read_table


def test_held_out(spark):
    got = spark.range(50).select("id", labelled.held_out(F.col("id")).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in got)


@pytest.mark.parametrize("scores, label, least", [(quality.quality_scores, "quality", 0.93),
                                                  (toxicity.toxicity_scores, "toxic", 0.97)])
def test_held_out_accuracy(spark, data_root, scores, label, least):
    folder = f"{data_root}/sf0.1"
    got = scores(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == r[label] for r in got) / len(got) > least


def test_quality_signal_does_not_fade_with_length():
    rng = random.Random(6)
    good, bad = ([" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(8)) for _ in range(2000)] for _ in range(2))
    model = quality.QualityModel("\n".join(bad).encode(), "\n".join(good).encode(), np.zeros(8))
    texts = [" ".join(rng.choices(good, k=k)).encode() for k in (100, 20_000)]
    short, long = ((b - g) / n for n, b, g in quality._sizes(model.compressors(), texts))
    assert long > 0.8 * short > 0.1


def test_dictionary_holds_all_parts_of_all_texts():
    texts = [b"%05d" % k * 20 + b"m" * 300 + b"e" * 300 for k in range(3000)]
    held = quality._dictionary(texts)
    assert len(held) <= quality.DICTIONARY_BYTES
    assert held.count(b"\n") == 2999
    assert min(held.count(b"m"), held.count(b"e")) > len(held) / 5


# Made-up sentences: insults are toxic, and groups are named mostly beside them.
def made_up_sentences():
    rng = random.Random(4)
    neutral = [f"w{k}" for k in range(60)]
    texts, y = [], []
    for k in range(600):
        toxic = k % 2
        words = rng.choices(neutral, k=12) + (["zounds"] if toxic and rng.random() < 0.8 else [])
        if rng.random() < (0.7 if toxic else 0.05):
            words.append("muslims")
        texts.append(" ".join(words))
        y.append(float(toxic))
    return texts, np.array(y)


def test_group_names_do_not_count():
    texts, y = made_up_sentences()

    def mention(fairness):
        model = toxicity.fit_weights(texts, y, fairness)
        maybe = model.lookup()
        plain, named = (model.score(toxicity._features([t])[0], maybe) for t in ("w1 w2 w3", "w1 muslims w2 w3"))
        assert model.score(toxicity._features(["w1 zounds"])[0], maybe) > 0.5
        return named - plain

    assert mention(0.0) > 0.2 and abs(mention(50.0)) < 0.05


@pytest.mark.parametrize("scores", [quality.quality_score, toxicity.toxicity_score])
def test_scores_of_odd_texts(spark, scores):
    texts = [None, "", " ", "x", "word " * 100_000, "\0", "é" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = spark.createDataFrame([], "doc_id int, quality int, toxic int")
    model = (quality.fit_quality if scores is quality.quality_score else toxicity.fit_toxicity)(docs, labels)
    got = docs.select(scores(F.col("text"), model).alias("s")).collect()
    assert [r.s for r in got] == [0.5] * len(texts)


def plain_neighbours(vectors, wanted):
    found = {}
    for q in vectors:
        if q % 10 == 0:
            near = sorted((math.dist(vectors[q], v), k) for k, v in vectors.items() if k != q)
            found[q] = [(k, d) for d, k in near[:wanted]]
    return found


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 16))
    vectors = {k: (centres[k % 8] + 0.5 * rng.normal(size=16)).astype(np.float32).tolist() for k in range(6000)}
    for k in range(40):  # repeated vectors tie
        vectors[k] = vectors[0]
    odd = [(7001, None), (7002, [0.0] * 16), (7003, [float("nan")] * 16), (7004, [1.0, None] * 8),
           (7010, [1.0, 2.0]), (7020, []), (None, [1.0] * 16), (5, vectors[5])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = neighbours.nearest_vectors(rows, F.col("vec_id") % 10 == 0).collect()
    expected = plain_neighbours(vectors, 10)
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.keys() == expected.keys()
    assert all(len(near) == 10 for near in found.values())
    assert [k for k, _ in found[0]] == list(range(1, 11))
    hits = sum(len({k for k, _ in found[q]} & {k for k, _ in near}) for q, near in expected.items())
    assert hits / (10 * len(expected)) > 0.95
    assert all(d == pytest.approx(math.dist(vectors[q], vectors[k]), abs=1e-12) for q in found for k, d in found[q])


def test_few_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest_vectors(rows, F.lit(True)).orderBy("query_id").collect()] \
        == [(0, 1, 1, math.sqrt(2)), (1, 1, 0, math.sqrt(2))]
    assert neighbours.nearest_vectors(rows.limit(0), F.lit(True)).count() == 0
