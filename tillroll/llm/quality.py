"""Text quality by compression: good text compresses better after good text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import held_out, labelled_sample
from tillroll.sources.tables import read_table

LEVEL = 3
DICTIONARY_BYTES = 1 << 18
# Compressed at a time. A longer text would soon refer to itself instead of the dictionaries.
PIECE_BYTES = 10_000
SAMPLE_PER_CLASS = 3000


@dataclass(frozen=True)
class QualityModel:
    """One dictionary of bad and one of good text, and the weights that turn
    the compressed sizes under both into a probability."""

    bad: bytes
    good: bytes
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.bad, self.good):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False,
                                                write_checksum=False, write_dict_id=False))
        return out


def _sizes(compressors: list[zstandard.ZstdCompressor], texts: list[bytes]) -> np.ndarray:
    """For each text: its length and the size of all its pieces after bad and after good text."""
    return np.array([(len(t), *(sum(len(c.compress(t[at:at + PIECE_BYTES])) for at in range(0, len(t) or 1, PIECE_BYTES))
                                for c in compressors)) for t in texts], float).reshape(-1, 3)


def _inputs(sizes: np.ndarray) -> np.ndarray:
    """Normalised size difference and how much the text repeats itself."""
    length, bad, good = sizes.T
    gain = (bad - good) / (length + 20)
    relative = (bad - good) / (bad + good)
    ratio = good / (length + 20)
    brief = 1 / np.sqrt(length + 20)
    x = np.stack([gain * 20, relative * 10, ratio * 4, ratio ** 2 * 8,
                  np.maximum(0, 0.2 - ratio) * 20, brief * 10, brief * gain * 200], 1)
    return np.concatenate([np.clip(x, -20, 20), np.ones((len(x), 1))], 1)


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - y) + ridge * weights
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _dictionary(texts: list[bytes]) -> bytes:
    """A piece of every text, each giving an equal share. The pieces come from
    the beginnings, middles and ends of texts alike."""
    share = max(1, DICTIONARY_BYTES // max(1, len(texts)) - 1)
    pieces = []
    for k, text in enumerate(texts):
        # Multiples of the golden ratio spread evenly between zero and one.
        at = int(k * 0.6180339887498949 % 1 * (max(0, len(text) - share) + 1))
        pieces.append(text[at:at + share])
    return b"\n".join(pieces)


def fit_quality(docs: DataFrame, labels: DataFrame,
                per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` labelled texts of each class.

    Half of the sample fills the dictionaries, the other half calibrates the
    score, since texts that are in a dictionary compress too well. Without
    labels of both classes every text scores one half.
    """
    sample = labelled_sample(docs, labels, "quality", per_class)
    texts = [text.encode() for text, _ in sample]
    y = np.array([label for _, label in sample], float)
    if len(set(y)) < 2:
        return QualityModel(b" " * 64, b" " * 64, np.zeros(8))
    half = np.arange(len(texts)) % 2 == 0
    parts = [_dictionary([t for t, a, b in zip(texts, half, y) if a and b == label])
             for label in (0, 1)]
    model = QualityModel(parts[0] or b" " * 64, parts[1] or b" " * 64, np.zeros(8))
    rest = [t for t, a in zip(texts, half) if not a]
    x = _inputs(_sizes(model.compressors(), rest))
    return QualityModel(model.bad, model.good, _calibrate(x, y[~half]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good. Reads whole texts; a null
    text scores as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = model.compressors()
        for batch in batches:
            sizes = np.concatenate([np.zeros((0, 3)), *(
                _sizes(compressors, [(t.as_py() or "").encode() for t in batch[at:at + 1000]])
                for at in range(0, len(batch), 1000))])
            x = _inputs(sizes) @ model.weights
            yield pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))

    return score.asNondeterministic()(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; ``predicted`` is 1 from 0.3 up.

    One row per row of ``documents``, repeated ids and empty texts included.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str,
              threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns.

    A null text scores as an empty one; repeated rows stay or go together.
    """
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= threshold)
