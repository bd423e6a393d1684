"""Text scores against a plain smoothed model."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm.scoring import text_scores

END = "</s>"


def tokens_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), END]


class PlainModel:
    """p(w | u v) from whole counts, without an automaton."""

    def __init__(self, texts, strengths):
        self.strengths, self.counts = strengths, Counter()
        for words in map(tokens_of, texts):
            self.counts.update((w,) for w in words)
            self.counts.update(zip([END, *words], words))
            self.counts.update(zip([END, *words], words, words[1:]))
        self.total = sum(c for k, c in self.counts.items() if len(k) == 1)
        self.kinds = sum(len(k) == 1 for k in self.counts)

    def chance(self, context, word):
        if not context:
            return (self.counts[word,] + 1) / (self.total + self.kinds + 1)
        shorter, seen = self.chance(context[1:], word), self.counts[context]
        if len(context) == 2 and seen < 2:
            return shorter
        strength = self.strengths[len(context) - 1]
        return (self.counts[*context, word] + strength * shorter) / (seen + strength)

    def score(self, text):
        words = [END, *tokens_of(text)]
        return sum(math.log10(self.chance(tuple(words[max(0, k - 2):k]), words[k])) for k in range(1, len(words)))


def made_up_rows():
    rng = random.Random(8)
    words = [f"w{k}" for k in range(40)] + ["É", "a\xa0b"]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "unknown words here"), (None, "w1 W2"), (None, None)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    rows += [(k + 10, rng.choice(texts) if k % 3 else rng.choice(texts).upper() + " new" + str(k)) for k in range(150)]
    return rows + rows[20:24] + [(999, " ".join(rng.choices(words, k=30_000)))]


@pytest.mark.parametrize("strengths", [(2.0, 0.5), (1000.0, 10.0)])
def test_scores(spark, strengths):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, block int").repartition(3)
    test = lambda doc_id: zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 == 2
    model = PlainModel([t for i, t in rows if not test(i)], strengths)
    expected = sorted(((i or 0, test(i), len(tokens_of(t)), sum(model.counts[w,] > 0 for w in tokens_of(t)), model.total,
                        round(sum(math.log10(model.chance((), w)) for w in tokens_of(t)), 5), round(model.score(t), 5))
                       for i, t in rows))
    got = text_scores(docs, strengths=strengths)
    assert [f.simpleString() for f in got.schema] == [
        "doc_id:bigint", "held_out:boolean", "n_tokens:bigint", "n_known:bigint", "train_tokens:bigint",
        "base_score:double", "score:double"]
    found = sorted((r[0] or 0, *r[1:5], round(r[5], 5), round(r[6], 5)) for r in got.collect())
    assert [f[:5] for f in found] == [e[:5] for e in expected]
    for f, e in zip(found, expected):
        assert f[5:] == pytest.approx(e[5:], abs=2e-5)


def test_chances_of_all_next_words_add_up(spark):
    """Every context spreads a probability of one over the known words and one unknown."""
    model = PlainModel(["a b c", "a b d", "b c", "a"], (1.0, 0.5))
    for context in [(), ("a",), ("b",), ("a", "b"), (END, "a")]:
        assert sum(model.chance(context, w) for w in ["a", "b", "c", "d", END, "unknown"]) == pytest.approx(1)


def test_no_training_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = sorted(text_scores(docs, F.lit(True)).collect())
    assert [tuple(r) for r in rows] == [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)]
    assert text_scores(docs.limit(0)).count() == 0
