"""Near-duplicate groups against comparing every pair, and components."""

import random
import re

import pytest

from tillroll.llm import near_duplicates as search
from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import near_duplicates, without_near_duplicates


def made_up_texts():
    """Copies with more and more words changed, around the threshold, plus odd ones."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(3000)]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "one  two\x0bthree", "one\xa0two three",
             "a b c d e", "a b c d e f", "a b c d e a b c d e"]
    for base in range(12):
        text = rng.choices(words, k=rng.choice([20, 60, 200]))
        for copy in range(12):
            own = list(text)
            for _ in range(rng.randint(0, max(1, len(own) // 22))):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n"]).join(own).upper() if copy % 5 == 4 else " ".join(own))
    passage = rng.choices(words, k=40)
    texts += [" ".join(rng.choices(words, k=15) + passage + rng.choices(words, k=k)) for k in range(30)]
    return texts


def plain_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        sets.append({tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set())
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 75 * len(one | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}


def test_groups(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs).collect()}
    assert got == plain_groups(texts)


def boilerplate_texts(n):
    """Texts that share 64 of their 90 words, every tenth with a near copy of its own."""
    rng = random.Random(n)
    shared, texts = [f"s{k}" for k in range(64)], []
    for k in range(n):
        own = [f"o{rng.randrange(10 ** 6)}" for _ in range(26)]
        texts.append(" ".join(shared + own))
        if k % 10 == 0:
            texts.append(" ".join(shared + own[:-3] + ["x", "y", f"z{k}"]))
    return texts


def test_boilerplate_is_not_compared_all_with_all(spark, monkeypatch):
    compare, rows = search.comparisons, []

    def counted(*tables):
        found = compare(*tables)
        rows.append(found.count())
        return found

    monkeypatch.setattr(search, "comparisons", counted)
    for n in (300, 1200):
        texts = boilerplate_texts(n)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs).collect()}
        assert got == plain_groups(texts)
        assert sum(not kept for _, _, kept in got.values()) == n // 10
    assert rows[1] <= 5 * rows[0] + 100


def test_few_unwanted_texts_are_moved(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'text' as text")
    named = docs.where("doc_id % 100 = 7").select("doc_id")
    found = {r.doc_id for r in search.probably_named(docs, named).collect()}
    assert set(range(7, 20_000, 100)) <= found
    assert len(found) < 220


def test_few_unwanted_sets_are_compared_or_moved(spark, monkeypatch):
    """Only the sets of the rows to link, and few others, take part in the join."""
    look_up, left = search.probably_named, []

    def counted(*args):
        found = look_up(*args)
        left.append(found.count())
        return found

    monkeypatch.setattr(search, "probably_named", counted)
    sets = spark.range(20_000).selectExpr("id as set_id", "array_repeat(cast(id % 2 as int), 64) as signature",
                                          "array(id % 2) as shingles")
    rows = spark.createDataFrame([(4, 0, 4, 4), (4, 0, 6, 6), (4, 0, 7, 7)],
                                 "leader long, part long, set_id long, component long")
    links = search._links(rows.where("set_id = 4"), rows.where("set_id > 4"), sets).collect()
    assert [tuple(r) for r in links] == [(6, 4)]
    assert len(left) == 1 and 3 <= left[0] < 23


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", "x"), (2, None, "x"),
         (None, None, None), (3, "A b c d e f", None)], "doc_id long, text string, component string")
    got = near_duplicates(docs).collect()
    assert sorted((r.n_shingles, r.component_id or 0) for r in got) == [(0, 0), (0, 2), (2, 1), (2, 1), (2, 1), (2, 1)]
    kept = without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) \
        == [(0, ""), (0, "a b c d e f"), (1, "a b c d e f"), (2, "")]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    rng = random.Random(seed)
    links = [(k, k + 1) for k in range(100, 130)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    low = {}
    for a, b in links:
        low[a], low[b] = a, b
    for _ in range(200):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    linked = {x for a, b in links if a != b for x in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(linked)
    assert {r.node: r.component for r in found} == {k: low[k] for k in linked}
