"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter, defaultdict

from tillroll.llm import search


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, best=10):
    found = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs if terms_of(text)]
    words, holders = sum(c.total() for _, c in found), Counter(t for _, c in found for t in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id].update(terms_of(text))
    out = []
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, counts in found:
            m = 10 + (90 * counts.total() * len(found)) // words
            score = sum(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms if counts[t])
            if score:
                scored.append((-score, doc_id is not None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=repr)


def made_up_rows():
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)] + ["É", "naïve", "x1"]
    often = [1 / (k + 1) for k in range(len(words))]
    docs = [(1, None), (2, ""), (3, "!!"), (None, "w7 W8 w9"), (4, "w7-w8_w9"), (5, "w250 " * 40)]
    docs += [(k, " ".join(rng.choices(words, often, k=rng.choice([3, 20, 200, 900])))) for k in range(10, 260)]
    docs += [(300 + k, docs[20][1]) for k in range(30)] + docs[30:32] + [(999, "w250 w251 " + "w1 " * 50_000)]
    items = [("a", "w7 w8, W9"), ("b", None), ("c", "unknown"), (None, "w250"), ("d", docs[20][1]), ("e", "É x1"), ("e", "w200"),
             ("f", " ".join(words)), ("a", "w7 w8, W9")]
    return docs, items


def test_ranks(spark, monkeypatch):
    docs, items = made_up_rows()
    texts = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    wanted = spark.createDataFrame([(*i, 0) for i in items], "item_id string, text string, rank int")
    monkeypatch.setattr(search, "BLOCK_TERMS", 5000)
    for best, chars in ((10, 200_000), (3, 300)):
        got = search.ranked_search(texts, wanted, best, chars)
        assert sorted(map(tuple, got.collect()), key=repr) == plain(docs, items, best)
    assert [f.simpleString() for f in got.schema] == ["item_id:string", "rank:int", "doc_id:bigint", "score:bigint"]


def test_bounds_hold_and_exclude(spark):
    """Bounds are never below the exact score, and near it for most documents."""
    docs, _ = made_up_rows()
    row = search.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).first()
    block = search._Block(row.asDict())
    terms = search.np.unique(block.terms)[:40]
    queries = search.Queries(terms, [search.np.arange(0, 40, 2), search.np.arange(5)], 280, 100_000, search.np.arange(1, 41) * 100)
    bounds = block.bounds(queries)
    exact = search.np.array([[block.score(queries, i, d) for d in range(len(block.ids))] for i in range(2)])
    assert (bounds >= exact).all() and exact.any()
    assert (bounds <= 1.5 * exact + 1).mean() > 0.5


def test_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_search(docs.limit(0), items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search.ranked_search(docs, items).collect()] == [(1, 1, 1)]
