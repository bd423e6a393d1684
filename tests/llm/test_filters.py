"""Line dedup, URL rules, mixing and decontamination against plain versions."""

import re
from collections import defaultdict

import pytest

from tillroll.llm import decontaminate, lines, mixing, urls

DOCS = "doc_id long, text string, source string, id string, rest int"
SHARED = "This Line Is Shared By Many"
# Made-up texts: shared, repeated, blank, null and very long ones.
ROWS = [
    (1, f"first one here\n  {SHARED}\t\nends", "b", "x", 1),
    (2, f"{SHARED.lower()}\n{SHARED}\n\n", "b", None, 2),
    (3, f"{SHARED} \nÀ la carte è così buona da noi\nshort", None, "x", 3),
    (4, None, "a", "x", None),
    (5, "", "a", "x", 5),
    (6, "à la carte è così buona da noi\nÀ la carte è così buona da noi", "c", "x", 6),
    (7, f"{SHARED}\nÀ la carte è così buona da noi", "c", "x", 7),
    (7, f"{SHARED}\nÀ la carte è così buona da noi", "c", "x", 7),
    (None, SHARED, "d", "x", 8),
    (9, "word " * 60_000 + "\n" + "a line of some length\n" * 5_000, "big", "x", 9),
    (10, "a line of some length", "big", "x", 9),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


def plain_line_dedup(rows):
    def key(line):
        return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        found = (text or "").split("\n")
        kept = [line for line in found if doc_id is None or len(holders[key(line)]) < 3
                or max(holders[key(line)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(found), len(found) - len(kept)))
    return out


def by_id(rows):
    return sorted(map(tuple, rows), key=repr)


def test_shared_lines(docs):
    got = lines.drop_shared_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert by_id(got.select("doc_id", "text", "n_lines", "n_dropped").collect()) \
        == by_id(plain_line_dedup(ROWS))
    assert by_id(got.select("doc_id", "source", "id", "rest").collect()) \
        == by_id((r[0], *r[2:]) for r in ROWS)


def test_shared_lines_of_nothing(docs):
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("a.net", "/", "allow"), ("example.com", "/en/deep/er", "allow")]
URLS = ["http://example.com/en/x", "https://WWW.Example.com/en/?q", "http://m.www.example.com/en/",
        "http://badexample.com/en/x", "http://example.com", "x://b.net/es/1#t", "x://a.net/es/1", "x://a.net/fr",
        "x://org/", "no scheme", "", None, "x://", "http://example.com/en/deep/erer", "x://com/://net/es/",
        "http://example.com?x=/en/", "x://.com/", "x://com./en/", "http://com/a\nb", "x://a.net/es/1"]


def plain_verdict(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub(r"[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "none"))


def test_url_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id int, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in urls.judge_urls(pages, rules, default="none").collect()}
    assert got == {k: plain_verdict(url) for k, url in enumerate(URLS)}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_url_rules_use_no_python(spark):
    pages = spark.createDataFrame([(1, "x://com/")], "page_id int, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert "Python" not in urls.judge_urls(pages, rules)._jdf.queryExecution().toString()


def test_word_count(docs):
    got = {r.doc_id: r.n for r in docs.select("doc_id", mixing.word_count(docs.text).alias("n")).collect()}
    assert got == {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in ROWS}


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in order}
        above = {s for s in order if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_meets_targets(spark):
    rows = [(k, "w " * (5 + k * 7 % 90), ["s1", "s2", "s3", "s4", None][min(k % 11, 4)], None, None)
            for k in range(4000)] + [(9000, "w " * 50, "s0", None, None), (9001, None, "s5", None, None)]
    mix = mixing.mix_documents(spark.createDataFrame(rows, DOCS))
    got = mix.collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mix.collect()), key=repr)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    expected = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for source, target in expected.items():
        assert taken[source] == pytest.approx(target, abs=60)


def test_mix_of_odd_rows(docs):
    assert mixing.mix_documents(docs).count() == len(ROWS)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mixed_corpus_keeps_documents_without_id(spark):
    rows = [(k if k % 3 else None, f"text {k} of a few words", "s", "x", k) for k in range(30)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mixed_corpus(spark, docs, "").collect()
    assert sorted(tuple(r)[:5] for r in got if r.doc_id is None) == sorted(r for r in rows if r[0] is None)
    assert len(got) == 30 and all(r.copies == 1 for r in got)


def plain_hits(text, items, window):
    def words(t):
        small = re.sub(r"[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)

    own, hit, found = words(text), set(), set()
    for name, item in items:
        seq = words(item)
        n = min(window, len(seq))
        for at in range(len(seq) - n + 1 if n else 0):
            for k in range(len(own) - n + 1):
                if own[k:k + n] == seq[at:at + n]:
                    hit.update(range(k, k + n))
                    found.add(name)
    return len(own), len(hit), sorted(x for x in found if x is not None)


@pytest.mark.parametrize("part_chars", [10_000, 40])
def test_benchmark_hits(spark, part_chars):
    # Made-up benchmark items, with repeated, short, blank and null ones.
    items = [("1", "one two three four five six"), ("2", "Été two, three"), ("3", "..."), ("4", None),
             (None, "lone words"), ("1", "one two three four five six"), ("10", "two three four five six seven")]
    texts = ["zero ONE two; three four five six seven eight", "x été two three y two three four five", None, "",
             "lone words and one two three four", "one two three four six five", "words lone", "lone\0words"]
    rows = [(k, t, None, None, None) for k, t in enumerate(texts)] + [(0, texts[0], None, None, None)]
    hits = decontaminate.benchmark_hits(spark.createDataFrame(rows, DOCS), spark.createDataFrame(
        items, "item_id string, text string"), window=4, part_chars=part_chars)
    got = hits.select("doc_id", "hits.n_words", decontaminate._hit_words(hits.hits.spans).alias("n"),
                      "hits.items").collect()
    assert sorted((r.doc_id, r.n_words, r.n, sorted(r["items"])) for r in got) \
        == sorted((r[0], *plain_hits(r[1], items, 4)) for r in rows)


