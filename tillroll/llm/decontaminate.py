"""Finding benchmark passages in documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import ASCII_CAPITALS, ASCII_SMALL, pack, unpack
from tillroll.llm.words import NOT_ALPHANUMERIC, WordHasher, runs
from tillroll.session import materialize
from tillroll.sources.tables import read_table

WINDOW = 10
# Benchmark text held at once, here and in every task; a larger benchmark takes several passes.
PART_CHARS = 20_000_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SMALL = str.maketrans(ASCII_CAPITALS, ASCII_SMALL)


def words_of(text: str | None) -> list[str]:
    """Runs of ASCII letters, digits and all non-ASCII characters, with small ASCII letters."""
    return _WORD.findall((text or "").translate(_SMALL))


class PassageIndex:
    """The word windows of benchmark items, by hash."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        hasher = WordHasher(NOT_ALPHANUMERIC)
        self.names = [name for name, _ in items]
        self.words = [words_of(text) for _, text in items]
        found: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for item, hashes in enumerate(hasher.rows(pa.array([text for _, text in items], pa.string()))):
            length = min(window, len(hashes))
            if length:
                for at, value in enumerate(runs(hashes, length).tolist()):
                    found.setdefault(length, {}).setdefault(value, []).append((item, at))
        self.windows = {length: (np.array(sorted(places), np.uint64), places)
                        for length, places in found.items()}
        # One bit for the first 20 bits of every hash: most words of a document
        # are dismissed by one look-up.
        self.maybe = {}
        for length, (values, _) in self.windows.items():
            self.maybe[length] = np.zeros(1 << 20, bool)
            self.maybe[length][values >> np.uint64(44)] = True

    def search(self, text: str | None, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[int]]:
        """The hit stretches of words (first, end) and the items found. Windows
        with equal hashes are compared word by word."""
        spans, items, words = [], set(), None
        for length, (values, places) in self.windows.items():
            seen = runs(hashes, length)
            for at in np.flatnonzero(self.maybe[length][seen >> np.uint64(44)]).tolist():
                owners = places.get(int(seen[at]), ())
                if owners and words is None:
                    words = words_of(text)
                same = [item for item, start in owners
                        if self.words[item][start:start + length] == words[at:at + length]]
                if same:
                    items.update(same)
                    spans.append((at, at + length))
        merged: list[tuple[int, int]] = []
        for first, end in sorted(spans):
            if merged and first <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((first, end))
        return merged, items


_FOUND = "struct<n_words: long, spans: array<struct<first: int, end: int>>, items: array<string>>"


def _search(text: Column, index: PassageIndex) -> Column:
    span = pa.struct([("first", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(_FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for texts in batches:
            counts, spans, items = [], [], []
            for row, hashes in enumerate(hasher.rows(texts)):
                hit, found = index.search(texts[row].as_py(), hashes) if len(hashes) else ([], ())
                counts.append(len(hashes))
                spans.append([{"first": a, "end": b} for a, b in hit])
                items.append(sorted({index.names[i] for i in found if index.names[i] is not None}))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)),
                 pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"])

    return search.asNondeterministic()(text)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   part_chars: int = PART_CHARS) -> DataFrame:
    """Add ``hits`` to ``docs``: its number of words (``n_words``), the stretches
    of words that occur in a benchmark item (``spans``) and the ids of those
    items (``items``).

    A window is ``window`` consecutive words of an item, or the whole of a
    shorter one; items without words are never found, and items without an id
    mark words but are not listed. Whole texts are searched where they lie,
    without a shuffle. A benchmark of more than ``part_chars`` characters is
    searched in parts, one pass over the documents for each: what a part finds is
    stored under the digest of the text before the next part is read.
    """
    sized = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    parts = 1 + int((sized.agg(F.sum(F.char_length("text"))).first()[0] or 0) // part_chars)

    def found(part: int) -> Column:
        items = sized.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        return _search(F.col("text"), PassageIndex([tuple(item) for item in items], window))

    if parts == 1:
        return docs.withColumn("hits", found(0))
    digest = F.sha2("text", 256)
    stored = [materialize(docs.select(digest.alias("digest"), found(part).alias("hits"))
                          .where(F.size("hits.spans") > 0).dropDuplicates(["digest"]))
              for part in range(1, parts)]
    earlier = reduce(DataFrame.union, stored).groupBy("digest").agg(
        F.flatten(F.collect_list("hits.spans")).alias("spans"), F.flatten(F.collect_list("hits.items")).alias("items"))
    # All columns of the documents travel in one, so that no name clashes.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "hits")).alias("doc"),
                       digest.alias("text_digest"), found(0).alias("last"))

    def joined(field: str) -> Column:
        both = F.concat(F.col("last")[field], F.coalesce(F.col(field), F.array()))
        return F.array_distinct(both).alias(field)

    return rows.join(earlier, F.col("text_digest") == F.col("digest"), "left").select(
        "doc.*", F.struct(F.col("last.n_words").alias("n_words"), joined("spans"), joined("items")).alias("hits"))


def _hit_words(spans: Column) -> Column:
    """Words in the union of stretches."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reached"))
    return F.aggregate(F.array_sort(spans), start, lambda seen, span: F.struct(
        (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["first"], seen["reached"]))
         ).alias("words"), F.greatest(seen["reached"], span["end"]).alias("reached")))["words"]


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that a benchmark item shares and which items do."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "hits.*")
    return hits.select(
        "doc_id", "n_words", _hit_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns they came with.

    Null and empty texts stay, and so do repeated rows, each judged by its text.
    """
    hits = benchmark_hits(pack(docs), read_table(spark, data_dir, "benchmark"))
    return unpack(hits.where(F.size("hits.spans") == 0), docs, [])
