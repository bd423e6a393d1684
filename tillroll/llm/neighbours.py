"""Nearest vectors by a permutation index.

A vector is known by the order in which it sees fixed pivots: near vectors see
nearly the same ones first. Each task holds one block of vectors with an inverted
file per pivot, which lists the vectors that have it among their nearest and at
which place. A query adds up the files of its own nearest pivots to the footrule
distance, the sum of all differences in place, and the best part of the block is
ranked again by true distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialize
from tillroll.sources.tables import read_table

PIVOTS = 128
NEAREST_PIVOTS = 32
# Part of all vectors that footrule passes on to the true distance.
RERANKED = 0.35
BLOCK_VECTORS = 4096


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pivot_places(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """For each vector, the place of every pivot by distance; ``nearest`` for all
    that are not among its nearest."""
    far = (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    order = np.argsort(far, 1, kind="stable")[:, :nearest]
    places = np.full(far.shape, nearest, np.int32)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int32)[None, :], 1)
    return places


class PivotFiles:
    """The inverted files of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, nearest: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.nearest = ids[order], vectors[order], nearest
        places = pivot_places(self.vectors, pivots, nearest)
        listed = [np.flatnonzero(column < nearest) for column in places.T]
        self.files = [(rows, column[rows]) for rows, column in zip(listed, places.T)]
        self.own = (nearest - places).sum(1)

    def search(self, own_id: int, query: np.ndarray, places: np.ndarray, wanted: int,
               share: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``wanted`` nearest, nearest first."""
        pivots = np.flatnonzero(places < self.nearest)
        # Without common pivots, both sides' places count in full.
        footrule = self.own + int((self.nearest - places[pivots]).sum())
        for pivot in pivots:
            rows, at = self.files[pivot]
            footrule[rows] -= 2 * (self.nearest - np.maximum(at, places[pivot]))
        keep = min(len(footrule), max(4 * wanted, int(np.ceil(share * len(footrule)))))
        # All that tie with the last one pass as well.
        near = np.flatnonzero(footrule <= np.partition(footrule, keep - 1)[keep - 1])
        near = near[self.ids[near] != own_id]
        distance = np.sqrt(((self.vectors[near] - query) ** 2).sum(1))
        first = np.lexsort((self.ids[near], distance))[:wanted]
        return self.ids[near[first]], distance[first]


def _search_blocks(pivots: np.ndarray, nearest: int, wanted: int, share: float) -> Callable:
    """Rows come sorted by block, its own vectors before the queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, held, files = None, [], [], None
        for batch in batches:
            found: list[tuple] = []
            vectors = batch.column("vector").flatten().to_numpy().astype(float).reshape(-1, pivots.shape[1])
            blocks, names = batch.column("block").to_pylist(), batch.column("vec_id").to_pylist()
            queries = np.array(batch.column("query").to_pylist(), bool)
            places = np.zeros((len(vectors), len(pivots)), np.int32)
            places[queries] = pivot_places(vectors[queries], pivots, nearest)
            for k, key in enumerate(blocks):
                if key != block:
                    block, ids, held, files = key, [], [], None
                if not queries[k]:
                    ids.append(names[k])
                    held.append(vectors[k].copy())
                elif held:
                    files = files or PivotFiles(np.array(ids), np.stack(held), pivots, nearest)
                    near, distance = files.search(names[k], vectors[k], places[k], wanted, share)
                    found.extend((names[k], int(a), float(d)) for a, d in zip(near, distance))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.float64())], ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(embeddings: DataFrame, queries: Column, wanted: int = 10, pivots: int = PIVOTS,
                    nearest_pivots: int = NEAREST_PIVOTS, reranked: float = RERANKED) -> DataFrame:
    """The ``wanted`` nearest other vectors, by Euclidean distance, of every row
    of ``embeddings`` (``vec_id``, ``embedding``) that meets ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    distance), ties to the smaller id. Vectors that are null, zero, or hold null
    or non-finite components take no part, nor do those of another length than
    most. A repeated id counts once, with its lowest vector.

    The pivots are ``pivots`` vectors chosen by hash; every vector is indexed.
    All queries meet all blocks of about 4,096 vectors, each block in one task,
    and only the best ``wanted`` of each block are shuffled on.
    """
    usable = (embeddings.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
              .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
              .agg(F.min("embedding").alias("vector"), F.max(queries).alias("query")))
    stored = materialize(usable)
    lengths = stored.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], empty)
    stored = stored.where(F.size("vector") == lengths["length"])
    blocks = -(-lengths["count"] // BLOCK_VECTORS)
    chosen = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    search = _search_blocks(np.array([row.vector for row in chosen], float),
                            min(nearest_pivots, len(chosen)), wanted, reranked)
    members = stored.select(F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(blocks)).alias("block"),
                            F.lit(False).alias("query"), "vec_id", "vector")
    asked = stored.where("query").select(F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")),
                                         F.lit(True), "vec_id", "vector")
    found = (members.union(asked).repartition("block").sortWithinPartitions("block", "query")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= wanted)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
