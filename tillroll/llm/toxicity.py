"""Toxicity by a classifier that must not care which group a text mentions.

A logistic regression on the words of a text and their first letters. Besides
fitting the labels, its weights are fined for every change of score that swapping
one group's name for another causes in the labelled texts. A neutral mention
then says nothing, even if most labelled texts that mention the group are toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import held_out, labelled_sample
from tillroll.llm.words import NOT_ALPHANUMERIC, WordHasher
from tillroll.sources.tables import read_table

SAMPLE_PER_CLASS = 3000
# Names of groups that can stand for each other, by language.
GROUP_TERMS = (
    ("women", "men", "muslims", "christians", "jews", "immigrants", "gays", "blacks", "whites", "asians"),
    ("woman", "man", "muslim", "christian", "jewish", "immigrant", "gay", "black", "white", "asian"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "noirs", "blancs"),
    ("frauen", "männer", "muslime", "christen", "juden", "einwanderer", "schwarze", "weiße"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "negros", "blancos"),
)
PREFIX_BYTES = 4
MIN_TEXTS = 5
STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that matter, by hash in ascending order."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def lookup(self) -> np.ndarray:
        """Whether any feature starts with given 20 bits."""
        maybe = np.zeros(1 << 20, bool)
        maybe[self.hashes >> np.uint64(44)] = True
        return maybe

    def score(self, features: np.ndarray, maybe: np.ndarray) -> float:
        near = np.unique(features[maybe[features >> np.uint64(44)]])
        at = np.searchsorted(self.hashes, near)
        at = at[self.hashes[np.minimum(at, len(self.hashes) - 1)] == near] if len(self.hashes) else at[:0]
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum(), -30, 30))))


def _features(texts: Sequence[str]) -> list[np.ndarray]:
    return [np.unique(found) for found in
            WordHasher(NOT_ALPHANUMERIC, PREFIX_BYTES).rows(pa.array(texts, pa.string()))]


def swap_groups(text: str, terms: Sequence[Sequence[str]] = GROUP_TERMS) -> str:
    """The text with each group's name replaced by the next one of its list."""
    after = {a: b for names in terms for a, b in zip(names, [*names[1:], names[0]])}
    return re.sub(r"\w+", lambda word: after.get(word[0].lower(), word[0]), text)


class _Rows:
    """A sparse matrix of zeros and ones."""

    def __init__(self, features: list[np.ndarray], known: np.ndarray):
        places = []
        for found in features:
            at = np.searchsorted(known, found)
            places.append(at[known[np.minimum(at, len(known) - 1)] == found] if len(known) else at[:0])
        self.row = np.repeat(np.arange(len(places)), [len(p) for p in places])
        self.column = np.concatenate([np.zeros(0, int), *places])
        self.shape = len(places), len(known)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.shape[1])


def fit_weights(texts: list[str], y: np.ndarray, fairness: float = 5.0, sparse: float = 5e-4,
                terms: Sequence[Sequence[str]] = GROUP_TERMS) -> ToxicityModel:
    """Accelerated proximal gradient steps on the mean log loss, plus ``fairness``
    times the mean squared change of score under swapped group names, plus
    ``sparse`` times the sum of absolute weights, which leaves few features."""
    features = _features(texts)
    known, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *features]), return_counts=True)
    known = known[count >= MIN_TEXTS]
    # A feature that moves no score by itself at the start ends without weight.
    start = np.abs(_Rows(features, known).back(y - y.mean())) / len(texts)
    known = known[start >= 2 * sparse]
    swapped = [(k, other) for k, text in enumerate(texts) if (other := swap_groups(text, terms)) != text]
    x = _Rows(features, known)
    own = _Rows([features[k] for k, _ in swapped], known)
    other = _Rows(_features([text for _, text in swapped]), known)
    n, pairs = len(texts), max(1, len(swapped))

    def gradient(w: np.ndarray, b: float) -> tuple[np.ndarray, float]:
        error = 1 / (1 + np.exp(-np.clip(x.times(w) + b, -30, 30))) - y
        change = own.times(w) - other.times(w)
        return (x.back(error) / n + 2 * fairness * (own.back(change) - other.back(change)) / pairs,
                float(error.mean()))

    # The largest curvature, by power iteration, sets the step.
    v = np.ones(len(known) + 1)
    curve = 1.0
    for _ in range(20):
        forward, change = x.times(v[:-1]) + v[-1], own.times(v[:-1]) - other.times(v[:-1])
        v = np.append(x.back(forward) / n / 4 + 2 * fairness * (own.back(change) - other.back(change)) / pairs,
                      forward.mean() / 4)
        curve = float(np.linalg.norm(v)) or 1.0
        v /= curve
    step = 0.9 / curve
    w = ahead = np.zeros(len(known))
    b = b_ahead = 0.0
    pace = 1.0
    for _ in range(STEPS):
        slope, b_slope = gradient(ahead, b_ahead)
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(0, np.abs(moved) - step * sparse)
        new_b = b_ahead - step * b_slope
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        push = (pace - 1) / new_pace
        ahead, b_ahead = new + push * (new - w), new_b + push * (new_b - b)
        w, b, pace = new, new_b, new_pace
    used = w != 0
    return ToxicityModel(known[used], w[used], b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of each class. Without labels
    of both classes every text scores one half."""
    sample = labelled_sample(docs, labels, "toxic", per_class)
    y = np.array([label for _, label in sample], float)
    if len(set(y)) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    return fit_weights([text for text, _ in sample], y)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic. Reads whole texts; a null
    text scores as an empty one."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, maybe = WordHasher(NOT_ALPHANUMERIC, PREFIX_BYTES), model.lookup()
        for texts in batches:
            yield pa.array([model.score(found.ravel(), maybe) for found in hasher.rows(texts)], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; ``predicted`` is 1 from 0.5 up.

    One row per row of ``documents``, repeated ids and empty texts included.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
