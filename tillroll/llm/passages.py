"""Removing passages of 100 bytes or more that appeared before.

Sorting the suffixes of a whole corpus would move every byte many times. But a
passage can only repeat where a short string inside it does. Each 100-byte window
names one: the 32-byte string with the lowest hash in it, its anchor, which equal
windows agree on. So each window belongs to one anchor, and only windows of the
same anchor are compared. Where all bytes around an anchor repeat, as they do in
copies, their digest tells; only the first of each is compared byte by byte with
others around the same anchor, in the task where these meet.

A short line that many documents hold amid different text gives an anchor with more
surroundings than a task can hold. The windows of such anchors are dealt by their own
digests instead, and an aggregation finds where each starts first.

Tasks sort shards of about a megabyte into suffix arrays, refining the order of
suffixes that still agree by the order of what follows them, as Larsson and
Sadakane do, until 100 bytes are told apart. When the surroundings of one anchor
fill several shards, a later shard's windows are looked up in the sorted windows
of the earlier ones by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import mix, text_buffer
from tillroll.session import materialize
from tillroll.sources.tables import read_table

PASSAGE = 100
ANCHOR = 32
SHARD_BYTES = 1 << 20
# Anchors that occur more often have their windows dealt over all tasks; the
# surroundings of any other fit into one shard.
CROWDED = 1 << 12
# Windows handed to Spark at a time.
_ROWS = 1 << 16
_SLICE = 1 << 19
_WINDOWS = PASSAGE - ANCHOR + 1
_PLACE = np.uint64((1 << 20) - 1)
_FACTOR = np.uint64(0x9FB21C651E98DF25)
# Sorts documents without an id behind all others.
_NO_ID = 2 ** 63 - 1


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, zeros past the end."""
    wide = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | wide[k:k + len(data)]
    return out


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window's anchor, the first one on a tie, with a digest of all
    bytes of its windows, and its place.

    A place is one number: where the first of the anchor's windows starts, then
    seven bits for how far into it the anchor lies, and seven for how many
    windows follow the first."""
    hashes, digests, places = [], [], []
    for start in range(0, max(0, len(text) - PASSAGE + 1), _SLICE):
        part = text[start:start + _SLICE + PASSAGE - 1]
        eight = mix(_eight_bytes(part))
        n = len(part) - ANCHOR + 1
        grams = eight[:n].copy()
        for k in (8, 16, 24):
            grams = mix(grams * _FACTOR + eight[k:k + n])
        low = (grams & ~_PLACE) | np.arange(n, dtype=np.uint64)
        width = 1
        while 2 * width <= _WINDOWS:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:len(low) - (_WINDOWS - width)], low[_WINDOWS - width:])
        at = (low & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        following = np.diff(first, append=len(at)) - 1
        at = at[first]
        end = first + following + PASSAGE
        digest = end.astype(np.uint64) - first.astype(np.uint64)
        # Three strings from the front and three from the back cover all bytes.
        for k in (first, first + ANCHOR, first + 2 * ANCHOR, end - 3 * ANCHOR, end - 2 * ANCHOR, end - ANCHOR):
            digest = mix(digest * _FACTOR + grams[k])
        hashes.append(grams[at])
        digests.append(digest)
        places.append((first + start) << 14 | (at - first) << 7 | following)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(digests), np.concatenate(places)


def _anchor_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        data, ends = text_buffer(texts)
        found = [anchors(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        found.append(anchors(data[:0]))
        lengths = np.concatenate([[0], np.cumsum([len(f[0]) for f in found[:-1]])])
        hashes, digests, places = (np.concatenate(part) for part in zip(*found))
        rows = pa.StructArray.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(digests.view(np.int64)), pa.array(places)],
            ["anchor", "digest", "place"])
        yield pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), rows)


def _surroundings(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """For each anchor of a text, a hash of it, all bytes of its windows, and
    where they start."""
    for texts, places in batches:
        data, ends = text_buffer(texts)
        listed = np.diff(places.offsets.to_numpy())
        place = places.flatten().to_numpy()
        start = place >> 14
        first = start + np.repeat(ends[:-1], listed)
        at, last = first + (place >> 7 & 127), first + (place & 127) + PASSAGE
        whole = data.tobytes()
        around = [whole[a:b] for a, b in zip(first.tolist(), last.tolist())]
        hashes = np.zeros(len(at), np.uint64)
        for k in range(0, ANCHOR, 8):
            eight = np.zeros(len(at), np.uint64)
            for j in range(8):
                eight = (eight << np.uint64(8)) | data[at + k + j]
            hashes = mix(hashes * _FACTOR + eight + np.uint64(1))
        rows = pa.StructArray.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(start, pa.int32()), pa.array(around, pa.binary())],
            ["anchor", "start", "around"])
        yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(listed)]), pa.int32()), rows)


def _window_starts(places: np.ndarray) -> np.ndarray:
    """Where each window of the given anchors starts."""
    count = (places & 127) + 1
    return np.repeat((places >> 14) - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each window of the anchors listed for a text, and where it starts."""
    rows: list[tuple[bytes, int, int, int]] = []

    def taken() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                          ["window", "doc", "tag", "start"])

    for batch in batches:
        data, ends = text_buffer(batch.column("text"))
        docs, tags = (batch.column(c).to_pylist() for c in ("doc", "tag"))
        for doc, tag, places, a, b in zip(docs, tags, batch.column("spread"), ends[:-1], ends[1:]):
            text, starts = data[a:b].tobytes(), _window_starts(places.values.to_numpy())
            for at in range(0, len(starts), _ROWS):
                rows += [(hashlib.blake2b(text[start:start + PASSAGE], digest_size=16).digest(), doc, tag, start)
                         for start in starts[at:at + _ROWS].tolist()]
                if len(rows) >= _ROWS:
                    yield taken()
    yield taken()


def suffix_classes(text: np.ndarray, length: int = PASSAGE) -> np.ndarray:
    """A number for every suffix that orders the suffixes by their first
    ``length`` bytes; suffixes that agree in them share it."""
    n = len(text)
    order = np.argsort(keys := _eight_bytes(text), kind="stable")
    ranks = np.zeros(n + length, np.int64)

    def rank(places: np.ndarray, sorted_keys: np.ndarray, base: np.ndarray | int) -> np.ndarray:
        """Number equal neighbours by where their run starts; returns who still ties."""
        new = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        starts = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        ranks[places] = 1 + (starts[run] if isinstance(base, int) else base[starts[run]])
        return np.diff(starts, append=len(places))[run] > 1

    tied = rank(order, keys[order], 0)
    slots, order = np.flatnonzero(tied), order[tied]
    known = 8
    while known < length and len(order):
        step = min(known, length - known)
        # Only suffixes that still tie are sorted, within their own run.
        keys = ranks[order] * (n + length + 1) + ranks[order + step]
        by = np.argsort(keys, kind="stable")
        order = order[by]
        tied = rank(order, keys[by], slots)
        slots, order = slots[tied], order[tied]
        known += step
    return ranks[:n]


class _Shards:
    """Collects surroundings in the order of their anchors and finds the windows
    that occur earlier in the corpus."""

    def __init__(self) -> None:
        self.anchor, self.seen = None, set()
        self.last: tuple[int, int, int] | None = None
        self.rows: list[tuple[int, int, int, bytes]] = []
        self.size = self.open_from = 0
        self.earlier: list[np.ndarray] = []
        self.found: list[tuple[int, int, int, int]] = []

    def add(self, anchor: int, doc: int, tag: int, start: int, around: bytes) -> None:
        if anchor != self.anchor:
            if len(self.rows) == self.open_from + 1 and not self.earlier:
                # Nothing to compare it with: no two windows of one anchor are equal.
                self.size -= len(self.rows.pop()[3])
            if self.size >= SHARD_BYTES or self.earlier:
                self.sort()
            self.anchor, self.seen, self.open_from, self.earlier = anchor, set(), len(self.rows), []
        elif self.last == (doc, tag, start):  # the document's row is repeated
            return
        self.last = doc, tag, start
        known = hashlib.blake2b(around, digest_size=16).digest()
        if known in self.seen:  # all its windows occurred before
            self.found.append((doc, tag, start, start + len(around)))
            return
        self.seen.add(known)
        self.rows.append((doc, tag, start, around))
        self.size += len(around)
        if self.size >= 4 * SHARD_BYTES:
            self.sort(stays_open=True)

    def sort(self, stays_open: bool = False) -> None:
        """Sort the shard and note each window of which an equal one starts earlier."""
        if not self.rows:
            return
        text = np.frombuffer(b"".join(r[3] for r in self.rows), np.uint8)
        sizes = np.array([len(r[3]) for r in self.rows])
        first = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(sizes)), sizes - PASSAGE + 1)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes - PASSAGE + 1) - (sizes - PASSAGE + 1),
                                                 sizes - PASSAGE + 1)
        place = first[row] + offset
        doc, tag, start = (np.array([r[k] for r in self.rows])[row] for k in range(3))
        start = start + offset
        classes = suffix_classes(text)[place]
        order = np.lexsort((start, tag, doc, classes))
        again = np.zeros(len(order), bool)
        again[order[1:]] = classes[order][1:] == classes[order][:-1]
        if self.earlier or stays_open:
            # Windows of the open anchor, against those of its earlier shards.
            own = np.flatnonzero(row >= self.open_from)
            windows = np.lib.stride_tricks.sliding_window_view(text, PASSAGE)[place[own]].copy().view(f"S{PASSAGE}")[:, 0]
            for known in self.earlier:
                at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
                again[own[known[at] == windows]] = True
            if stays_open:
                self.earlier.append(np.unique(windows))
        hit = np.flatnonzero(again)
        if len(hit):
            new = np.append(True, (np.diff(hit) > 1) | (np.diff(row[hit]) > 0))
            lows, highs = hit[new], hit[np.append(new[1:], True)]
            self.found += zip(doc[lows].tolist(), tag[lows].tolist(), start[lows].tolist(),
                              (start[highs] + PASSAGE).tolist())
        self.rows, self.size, self.open_from = [], 0, 0

    def take(self) -> pa.RecordBatch:
        found, self.found = self.found, []
        return pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], pa.int64()) for k in range(4)], ["doc", "tag", "first", "end"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shards = _Shards()
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "tag", "start", "around"))):
            shards.add(*row)
        yield shards.take()
    shards.sort()
    yield shards.take()


_CUT = "struct<spans: array<struct<first: long, end: long>>, removed: long, kept_sha256: string>"


def _cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Merge the stretches found in each text and digest what is left. They are
    given as places of anchors, by their ends, or as places of anchors of which
    all windows occurred before but those that start where listed."""
    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
    for texts, places, stretches, spread, opened in batches:
        data, ends = text_buffer(texts)
        out = []
        for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            place, found = places[k].values.to_numpy(), stretches[k].values
            again = np.setdiff1d(_window_starts(spread[k].values.to_numpy()), opened[k].values.to_numpy())
            first = np.concatenate([place >> 14, found.field("first").to_numpy(), again])
            end = np.concatenate([(place >> 14) + (place & 127) + PASSAGE, found.field("end").to_numpy(), again + PASSAGE])
            order = np.argsort(first, kind="stable")
            first, end = first[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(np.append(True, first[1:] > end[:-1])[:len(first)])
            spans = list(zip(first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist() if len(new) else []))
            left, at = hashlib.sha256(), a
            for low, high in spans:
                left.update(data[at:a + low])
                at = a + high
            left.update(data[at:b])
            out.append({"spans": [{"first": low, "end": high} for low, high in spans],
                        "removed": sum(high - low for low, high in spans), "kept_sha256": left.hexdigest()})
        yield pa.array(out, pa.struct([("spans", pa.list_(span)), ("removed", pa.int64()),
                                       ("kept_sha256", pa.string())]))


def anchor_places(texts: DataFrame) -> DataFrame:
    """Places of anchors that occur more than once, per ``doc`` and ``tag`` of ``texts``.

    All bytes around those in ``again`` occurred before. The others differ from all
    before them and may still share windows: those in ``compared`` are to be compared
    anchor by anchor; those in ``spread`` belong to anchors too frequent for that.
    """
    listed = F.arrow_udf(_anchor_lists, "array<struct<anchor: long, digest: long, place: long>>").asNondeterministic()
    found = texts.select("doc", "tag", F.explode(listed("text")).alias("a")).select("doc", "tag", "a.*")
    alike, anchored = Window.partitionBy("anchor", "digest"), Window.partitionBy("anchor")
    new = F.col("nth") == 1
    return (found.withColumn("nth", F.rank().over(alike.orderBy("doc", "tag", "place")))
            .withColumn("differ", F.min("digest").over(anchored) != F.max("digest").over(anchored))
            .withColumn("crowded", F.count(F.lit(1)).over(anchored) > CROWDED)
            .where("nth > 1 or differ").groupBy("doc", "tag")
            .agg(F.collect_set(F.when(~new, F.col("place"))).alias("again"),
                 F.collect_set(F.when(new & ~F.col("crowded"), F.col("place"))).alias("compared"),
                 F.collect_set(F.when(new & F.col("crowded"), F.col("place"))).alias("spread")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find every byte that lies in a 100-byte string which also starts earlier:
    in a document with a smaller id, or further up in the same one.

    Reads ``doc_id`` and ``text`` (as UTF-8; null is empty). Returns per row
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal stretches of such bytes,
    ``first`` and ``end``), ``n_removed`` and ``kept_sha256``, a digest of all
    other bytes. Rows that repeat id and text count as one document; other texts
    of an id follow each other in a fixed order; rows without an id (or with
    the largest long as id) come last.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    # Millions of rows carry the tag, so it only differs from zero where ids repeat.
    repeated = docs.groupBy(doc.alias("repeated")).count().where("count > 1").select("repeated")
    keyed = docs.select(doc.alias("doc"), F.lit(0).cast("long").alias("tag"), F.coalesce("text", F.lit("")).alias("text"))
    if not repeated.isEmpty():
        keyed = keyed.join(repeated, F.col("doc") == F.col("repeated"), "left").select(
            "doc", F.when(F.col("repeated").isNotNull(), F.xxhash64("text")).otherwise(0).alias("tag"), "text")
    # Small beside the texts, and read several times below.
    places = materialize(anchor_places(keyed))
    # All joins below need the texts dealt by document, so Spark moves them once.
    dealt = keyed.repartition("doc")
    around = F.arrow_udf(_surroundings, "array<struct<anchor: long, start: int, around: binary>>")
    stretches = (dealt.join(places.where(F.size("compared") > 0).select("doc", "tag", "compared"), ["doc", "tag"])
                 .select("doc", "tag", F.explode(around.asNondeterministic()("text", "compared")).alias("s"))
                 .select("s.anchor", "doc", "tag", "s.start", "s.around")
                 .repartition("anchor").sortWithinPartitions("anchor", "doc", "tag", "start")
                 .mapInArrow(_repeated, "doc long, tag long, first long, end long")
                 .groupBy("doc", "tag").agg(F.collect_list(F.struct("first", "end")).alias("found")))
    marked = (dealt.join(places.select("doc", "tag", "again", "spread"), ["doc", "tag"], "left")
              .join(stretches, ["doc", "tag"], "left"))
    spread = places.where(F.size("spread") > 0).select("doc", "tag", "spread")
    if spread.isEmpty():
        marked = marked.withColumn("opened", F.lit(None).cast("array<long>"))
    else:
        # The minimum is taken before rows move, so a common window loads no task.
        # A document holds few enough first windows to list them.
        opened = (dealt.join(spread, ["doc", "tag"]).select("doc", "tag", "text", "spread")
                  .mapInArrow(_windows, "window binary, doc long, tag long, start long")
                  .groupBy("window").agg(F.min(F.struct("doc", "tag", "start")).alias("at")).select("at.*")
                  .groupBy("doc", "tag").agg(F.collect_list("start").alias("opened")))
        marked = marked.join(opened, ["doc", "tag"], "left")
    cut = F.arrow_udf(_cut, _CUT).asNondeterministic()
    none = F.array().cast("array<long>")
    return (marked
            .select(F.nullif("doc", F.lit(_NO_ID)).cast(docs.schema["doc_id"].dataType).alias("doc_id"),
                    F.octet_length("text").cast("long").alias("n_bytes"),
                    cut("text", F.coalesce("again", none),
                        F.coalesce("found", F.array().cast("array<struct<first: long, end: long>>")),
                        F.coalesce("spread", none), F.coalesce("opened", none)).alias("cut"))
            .select("doc_id", "n_bytes", "cut.spans", F.col("cut.removed").alias("n_removed"), "cut.kept_sha256"))


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats earlier text and a digest of the rest."""
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
