"""Repeated passages against a search of every 100-byte string."""

import hashlib
import random

import numpy as np
import pytest

from tillroll.llm import passages


def made_up_docs():
    """Texts that share passages, copies, runs of one letter and odd rows."""
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice(["ab", "cde", " ", "é", "f\n"]) for _ in range(n))

    shared = [prose(60), prose(45), "x" * 300, prose(400)]
    docs = [(k, prose(rng.randint(0, 60)) + rng.choice(shared) + prose(20) + rng.choice(shared)) for k in range(1, 40)]
    docs += [(0, shared[0]), (50, shared[3]), (50, shared[3]), (51, None), (52, ""), (53, "short"), (None, shared[3]),
             (54, shared[0][:99]), (55, shared[3] * 3)]
    rng.shuffle(docs)
    return docs


def plain(docs):
    seen, out = {}, {}
    for doc_id, text in sorted(set(docs), key=lambda d: (d[0] is None, d[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = True
            seen.setdefault(window, doc_id)
        edges = np.diff(np.concatenate([[0], gone.astype(int)]))
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        out[doc_id] = (len(data), int(gone.sum()), int((edges == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("data", [b"abracadabra" * 9, b"\0\0\0", b"a" * 250, bytes(range(256)) + bytes(range(200))])
def test_suffix_classes(data):
    got = passages.suffix_classes(np.frombuffer(data, np.uint8), 20).tolist()
    tails = [data[k:k + 20].ljust(20, b"\0") for k in range(len(data))]
    if b"\0" not in data:
        assert [(a > b) - (a < b) for a, b in zip(got, got[1:])] == [(a > b) - (a < b) for a, b in zip(tails, tails[1:])]
        assert len(set(got)) == len(set(tails))


def unpacked(text):
    """Per anchor: its hash, where its first and last window start, and where it lies."""
    hashes, _, places = (v.tolist() for v in passages.anchors(text))
    return [(h, p >> 14, (p >> 14) + (p & 127), (p >> 14) + (p >> 7 & 127)) for h, p in zip(hashes, places)]


def test_each_window_has_one_anchor():
    text = np.random.default_rng(2).integers(97, 123, passages._SLICE + 5000, np.uint8)
    found = unpacked(text)
    assert [w for _, first, last, _ in found for w in range(first, last + 1)] == list(range(len(text) - 99))
    assert all(last <= at <= first + 68 for _, first, last, at in found)


def test_equal_windows_share_an_anchor():
    rng = np.random.default_rng(1)
    text, window = rng.integers(97, 100, 3000, np.uint8), rng.integers(97, 100, 100, np.uint8)
    text[700:800] = text[2000:2100] = window
    own = [[(h, at - start) for h, first, last, at in unpacked(text) if first <= start <= last] for start in (700, 2000)]
    assert len(own[0]) == 1 and own[0] == own[1]


def test_equal_surroundings_share_a_digest():
    rng = np.random.default_rng(3)
    text = rng.integers(97, 100, 4000, np.uint8)
    text[2500:3500] = text[500:1500]
    text[3000] = 120
    alike = {}
    for digest, place in zip(*(v.tolist() for v in passages.anchors(text)[1:])):
        start = place >> 14
        alike.setdefault(digest, []).append(text[start:start + (place & 127) + 100].tobytes())
    assert all(len(set(same)) == 1 for same in alike.values())
    assert len({same[0] for same in alike.values()}) == len(alike) < sum(map(len, alike.values()))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 2000])
def test_shards(monkeypatch, shard_bytes):
    """In one process, with shards large enough for all or so small that one anchor fills several."""
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)
    docs = sorted({d for d in made_up_docs() if d[0] is not None and d[1]}, key=lambda d: d[0])
    rows = []
    for doc_id, text in docs:
        data = text.encode()
        for anchor, first, last, _ in unpacked(np.frombuffer(data, np.uint8)):
            rows.append((anchor, doc_id, 0, first, data[first:last + 100]))
    shards = passages._Shards()
    for row in sorted(rows):
        shards.add(*row)
    shards.sort()
    gone = {doc_id: np.zeros(len(text.encode()), bool) for doc_id, text in docs}
    for doc_id, _, first, end in shards.found:
        gone[doc_id][first:end] = True
    expected = plain(docs)
    assert {k: int(v.sum()) for k, v in gone.items()} == {k: expected[k][1] for k in gone}


def test_repeated_passages(spark):
    docs = made_up_docs()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = passages.repeated_passages(table).collect()
    expected = plain(docs)
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in got} == expected
    assert passages.repeated_passages(table.limit(0)).count() == 0


def test_line_amid_different_text(spark, monkeypatch):
    """A short line that many made-up texts hold gives an anchor whose surroundings all differ."""
    monkeypatch.setattr(passages, "CROWDED", 20)
    rng = random.Random(5)

    def prose(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    line, before = prose(80), [prose(60) for _ in range(4)]
    lined = [(k, rng.choice(before) + line + prose(rng.randint(0, 90))) for k in range(100, 220)]
    table = spark.createDataFrame(lined, "doc long, text string").selectExpr("doc", "0L tag", "text")
    most = passages.anchor_places(table).selectExpr("sum(size(compared))", "sum(size(spread))").first()
    assert most[0] < 100 < most[1]
    docs = [*made_up_docs(), *lined, lined[-1]]
    got = passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in got} == plain(docs)
