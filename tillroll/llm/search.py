"""The best documents for each of many queries, found through bit-sliced signatures.

Every document has a Bloom signature of its terms. Signatures of like width stand side
by side in a block and are stored by slice: one bitmap over the block's documents for
every bit. The slices of a term, combined, show all documents that may hold it, and
those of further marks how often at most. Summed up with the weights of a query's terms,
they bound every score from above. Only documents whose bound reaches the tenth best
score known are scored exactly, from the term counts that the block holds as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tillroll.llm import tally
from tillroll.llm.words import NOT_ALPHANUMERIC, WordHasher, mix
from tillroll.session import materialize
from tillroll.sources.tables import read_table

BEST = 10
# Query text that one pass over the index answers; longer lists take several passes.
PART_CHARS = 200_000
# Terms and documents collected before blocks are closed.
BLOCK_TERMS = 1 << 19
BLOCK_DOCS = 1 << 12
# A signature marks that a term occurs at least so many times, at three bits each.
TIMES = np.array([1, 2, 4, 8])
BITS = 3
MAX_WIDTH = 1 << 21
_MARKS = mix(np.arange(1, len(TIMES) + 1, dtype=np.uint64))


def _slots(terms: np.ndarray, mark: int, width: int) -> np.ndarray:
    """The bits of a term's mark: one column for each."""
    mixed = mix(terms ^ _MARKS[mark])
    return np.stack([(mixed >> np.uint64(21 * k)) & np.uint64(width - 1) for k in range(BITS)], -1).astype(np.int64)


def _width(terms: np.ndarray, times: np.ndarray) -> int:
    """Eight to sixteen bits for each mark of a document, a power of two."""
    marks = sum(int((times >= least).sum()) for least in TIMES)
    return min(MAX_WIDTH, 1 << max(6, math.ceil(math.log2(8 * marks))))


def _index_row(ids: pa.Array, docs: list[tuple], width: int) -> pa.RecordBatch:
    slices = np.zeros((width, len(docs)), bool)
    for at, (_, _, terms, times) in enumerate(docs):
        for mark, least in enumerate(TIMES):
            slices[_slots(terms[times >= least], mark, width), at] = True
    column = lambda k: np.concatenate([d[k] for d in docs])
    sizes, kinds = np.array([d[1] for d in docs], np.uint32), np.array([len(d[2]) for d in docs], np.uint32)
    return pa.RecordBatch.from_arrays(
        [pa.array([len(docs)], pa.int64()), pa.array([int(sizes.sum(dtype=np.int64))], pa.int64()),
         pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), ids.take(pa.array([d[0] for d in docs]))),
         pa.array([width], pa.int32()),
         *(pa.array([tally.packed(v)], pa.binary())
           for v in (sizes, kinds, column(2), column(3).astype(np.uint32), np.packbits(slices, axis=1).ravel()))],
        ["docs", "words", "ids", "width", "sizes", "kinds", "terms", "times", "slices"])


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(NOT_ALPHANUMERIC)
    for batch in batches:
        held: dict[int, list] = {}
        size = 0
        for row, hashes in enumerate(hasher.rows(batch.column(1))):
            if len(hashes):
                terms, times = np.unique(hashes, return_counts=True)
                width = _width(terms, times)
                held.setdefault(width, []).append((row, len(hashes), terms, times))
                size += len(terms)
                if len(held[width]) == BLOCK_DOCS:
                    yield _index_row(batch.column(0), held.pop(width), width)
            if size >= BLOCK_TERMS or row + 1 == len(batch):
                for width, docs in held.items():
                    yield _index_row(batch.column(0), docs, width)
                held, size = {}, 0


def build_index(docs: DataFrame) -> DataFrame:
    """Store the blocks of signatures and term counts of all documents with terms."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return tally.store_rows(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _index_blocks, f"docs long, words long, ids array<{id_type}>, width int, sizes binary, kinds binary, "
                       "terms binary, times binary, slices binary"))


@dataclass
class Queries:
    """Terms of one part of the queries. ``items`` holds for every query the
    places of its terms in ``terms``."""

    terms: np.ndarray
    items: list[np.ndarray]
    docs: int = 0
    words: int = 0
    weights: np.ndarray | None = None

    def value(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What terms count that occur so often in documents of such sizes."""
        norm = 10 + (90 * sizes * self.docs) // self.words
        return (1_000_000_000 * times) // (1000 * times + 8 * norm)


class _Block:
    """One row of the index."""

    def __init__(self, row: dict):
        self.ids, self.width = row["ids"], row["width"]
        self.sizes = tally.unpacked(row["sizes"], np.uint32).astype(np.int64)
        self.ends = np.cumsum(tally.unpacked(row["kinds"], np.uint32).astype(np.int64))
        self.terms = tally.unpacked(row["terms"], np.uint64)
        self.times = tally.unpacked(row["times"], np.uint32).astype(np.int64)
        self.slices = tally.unpacked(row["slices"], np.uint8).reshape(self.width, -1)

    def bounds(self, queries: Queries) -> np.ndarray:
        """No document scores more for a query than this (queries by documents)."""
        docs = np.arange(len(self.ids))
        # The most that a term can count by the highest mark seen; none counts nothing.
        most = np.stack([np.zeros(len(docs), np.int64),
                         *(queries.value(np.minimum(2 * t - 1, self.sizes), self.sizes) for t in TIMES[:-1]),
                         queries.value(self.sizes, self.sizes)])
        out = np.zeros((len(queries.items), len(docs)), np.int64)
        owners = [[] for _ in queries.terms]
        for item, places in enumerate(queries.items):
            for place in places.tolist():
                owners[place].append(item)
        for low in range(0, len(queries.terms), 256):
            terms = queries.terms[low:low + 256]
            marked, level = True, 0
            for mark in range(len(TIMES)):
                seen = np.bitwise_and.reduce(self.slices[_slots(terms, mark, self.width)], axis=1)
                marked = marked & np.unpackbits(seen, axis=1, count=len(docs)).astype(bool)
                level = level + marked
            weighted = most[level, docs] * queries.weights[low:low + 256, None]
            for place in np.flatnonzero(level.any(1)).tolist():
                for item in owners[low + place]:
                    out[item] += weighted[place]
        return out

    def score(self, queries: Queries, item: int, doc: int) -> int:
        low = int(self.ends[doc - 1]) if doc else 0
        terms, places = self.terms[low:self.ends[doc]], queries.items[item]
        wanted = queries.terms[places]
        at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
        held = terms[at] == wanted
        values = queries.value(self.times[low:self.ends[doc]][at[held]], self.sizes[doc])
        return int((queries.weights[places[held]] * values).sum())


def _each(function: Callable[[_Block], dict[str, list]], types: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                yield pa.RecordBatch.from_pydict(function(_Block(row)), types)
    return run


def _holders(queries: Queries) -> Callable:
    """How many documents of a block hold each term."""
    def count(block: _Block) -> dict[str, list]:
        at = np.minimum(np.searchsorted(queries.terms, block.terms), len(queries.terms) - 1)
        counts = np.bincount(at[queries.terms[at] == block.terms], minlength=len(queries.terms))
        held = np.flatnonzero(counts)
        return {"term": held.tolist(), "docs": counts[held].tolist()}
    return _each(count, pa.schema([("term", pa.int32()), ("docs", pa.int64())]))


def _best(queries: Queries, least: np.ndarray | None, best: int, id_type: pa.DataType) -> Callable:
    """Exact scores of the best documents of a block. With ``least`` every document
    is scored whose bound reaches it; without, those with the highest bounds."""
    def find(block: _Block) -> dict[str, list]:
        bounds, found = block.bounds(queries), []
        for item, bound in enumerate(bounds):
            if least is None:
                docs = np.argpartition(-bound, best - 1)[:best] if len(bound) > best else np.arange(len(bound))
                docs = docs[bound[docs] > 0]
            else:
                docs = np.flatnonzero(bound >= max(1, int(least[item])))
            scored = [(-block.score(queries, item, doc), block.ids[doc] is not None, block.ids[doc])
                      for doc in docs.tolist()]
            found += [(item, doc_id, -score) for score, _, doc_id in sorted(s for s in scored if s[0])[:best]]
        return dict(zip(("item", "doc_id", "score"), map(list, zip(*found)))) if found \
            else {"item": [], "doc_id": [], "score": []}
    return _each(find, pa.schema([("item", pa.int32()), ("doc_id", id_type), ("score", pa.int64())]))


def _ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _answer(index: DataFrame, items: pa.Table, docs: int, words: int, best: int) -> DataFrame | None:
    """The best documents for one part of the queries."""
    spark, types = index.sparkSession, index.schema["ids"].dataType.elementType
    id_type = to_arrow_type(types)
    hashed = [np.unique(np.concatenate([np.zeros(0, np.uint64), *WordHasher(NOT_ALPHANUMERIC).rows(
        pa.array(texts, pa.string()))])) for texts in items["texts"].to_pylist()]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashed]))
    if not len(terms) or not words:
        return None
    queries = Queries(terms, [np.searchsorted(terms, h) for h in hashed], docs, words)
    counts = np.zeros(len(terms), np.int64)
    for row in index.mapInArrow(_holders(queries), "term int, docs long").groupBy("term").agg(F.sum("docs")).collect():
        counts[row[0]] = row[1]
    queries.weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(c) + 1))) for c in counts])
    found = f"item int, doc_id {types.simpleString()}, score long"
    least = np.zeros(len(hashed), np.int64)
    first = _ranked(index.mapInArrow(_best(queries, None, best, id_type), found), best)
    for row in first.where(F.col("rank") == best).select("item", "score").collect():
        least[row[0]] = row[1]
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(hashed)), pa.int32()),
                                            "item_id": items["item_id"]}))
    return (_ranked(index.mapInArrow(_best(queries, least, best, id_type), found), best)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST, part_chars: int = PART_CHARS) -> DataFrame:
    """The ``best`` documents for every item, by the rarity and frequency of shared terms.

    Terms are runs of ASCII letters, digits and all non-ASCII characters, with small
    ASCII letters. Of N documents with terms, df hold a term; it then weighs
    1000 ln((2 N + 2) / (2 df + 1)), rounded down. A document that holds it tf times adds
    the weight times 10^9 tf / (1000 tf + 8 m), where m = 10 + 90 n / (mean n) for its n
    terms; divisions round down. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score`` for scores above 0; the smaller ``doc_id`` goes first among equal scores.

    Texts of one ``item_id`` count as one item. Documents that repeat an id are ranked
    each by its own text. Null texts have no terms. Items are collected in parts of about
    ``part_chars`` characters, each with two passes over the index, so an item list of
    any length needs no more memory.
    """
    index = build_index(docs)
    size = index.agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).first()
    found, parts = None, 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // part_chars
    for part in range(parts):
        mine = (items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
                .groupBy("item_id").agg(F.collect_set("text").alias("texts")).toArrow())
        answer = _answer(index, mine, size.docs or 0, size.words or 0, best)
        if answer is not None:
            # Stored, so that the part's terms can leave the driver.
            answer = materialize(answer)
            found = answer if found is None else found.union(answer)
    if found is None:
        return items.sparkSession.createDataFrame([], StructType([
            items.schema["item_id"], StructField("rank", IntegerType()), docs.schema["doc_id"],
            StructField("score", LongType())]))
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best ``documents`` for every ``benchmark`` item."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
