"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

from tillroll.llm.collocations import collocations


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain(rows, min_count, limit):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        held = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and p[i:j] in frequent and a >= frequent[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in held:
                score, k = min((1000 * a * sizes[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(12)] + ["É", "Big", "a"]
    fixed = ["new york city", "New York City hall now", "a a a a a a", "ab\xa0c d\x0be f"]
    rows = [(None, None), ("en", ""), ("en", " \t.,"), (None, "one two. one two, one two")]
    for k in range(160):
        text = [rng.choice([*words, *fixed]) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(40)]
        rows.append((rng.choice(["en", "en", "de", None, "und"]), "".join(text)))
    return rows


def test_phrases(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, words string, key int")
    for min_count, limit in ((5, 2000), (12, 7)):
        got = collocations(docs.repartition(3), min_count=min_count, limit=limit)
        assert sorted(map(tuple, got.collect())) == plain(rows, min_count, limit)
    assert [f.simpleString() for f in got.schema] == [
        "lang:string", "rank:int", "phrase:string", "a:bigint", "l:bigint", "r:bigint", "n:bigint", "score:bigint"]


def test_nothing(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).count() == 0
