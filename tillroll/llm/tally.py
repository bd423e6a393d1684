"""Exact totals of the keys that blocks of documents hold.

A block asks with its sorted distinct keys and how often it holds each. Keys are
dealt out in ranges, so that equal ones of all blocks meet in one task, and every
block gets the totals of its own keys back. Key arrays travel whole: a row holds
all of a block's keys in one range, and ranges without a key make no row. A key
arrives at most once from each block, so frequent keys crowd no task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import materialize, shared_dir

# Keys that one range holds on average; a task has one range in memory at a time.
RANGE_KEYS = 2_000_000
ASKED = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int64()),
                   ("keys", pa.binary()), ("counts", pa.binary())])
ASKED_TYPE = "block long, kind int, part long, keys binary, counts binary"
_TOLD = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int64()),
                   ("totals", pa.binary()), ("firsts", pa.binary()), ("found", pa.int64())])


# Spark reads the rows of a row group together, so large rows come few in a group.
_FEW_ROWS = {"parquet.block.row.count.limit": 4}


def store_rows(rows: DataFrame) -> DataFrame:
    """Store a table whose rows hold megabytes."""
    return materialize(rows, **_FEW_ROWS)


def new_folder(spark: SparkSession) -> str:
    """A folder for one table of blocks under the shared folder."""
    return f"{shared_dir(spark)}/tillroll/stored/blocks-{uuid.uuid4().hex}"


def store_blocks(blocks: DataFrame, folder: str) -> DataFrame:
    """Store a table whose rows hold megabytes in ``folder`` (a new one), in buckets
    by ``block``: answers then come to the blocks, which stay where they are.

    The catalog entry that bucketing needs is dropped again; the files stay.
    """
    spark = blocks.sparkSession
    name = f"tillroll_blocks_{uuid.uuid4().hex}"
    (blocks.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
     .option("path", folder)
     .options(**_FEW_ROWS).saveAsTable(name, format="parquet"))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes, all highest bytes first, which suits sorted and
    small numbers."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(planes).tobytes())


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    whole = zstandard.ZstdDecompressor().decompress(data)
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(whole, np.uint8).reshape(size, len(whole) // size)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def ask(block: int, kind: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> Iterator[dict]:
    """Rows that ask for the totals of ``keys`` (sorted, distinct, 64-bit unsigned)."""
    if not len(keys):
        return
    part = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(keys)]])
    counts = counts.astype(np.uint32)
    for low, high in zip(cuts[:-1], cuts[1:]):
        yield {"block": block, "kind": kind, "part": int(part[low]),
               "keys": packed(keys[low:high]), "counts": packed(counts[low:high])}


def _summed(kind: int, part: int, rows: list[tuple]) -> pa.RecordBatch:
    keys = np.concatenate([unpacked(row[1], np.uint64) for row in rows])
    held = [unpacked(row[2], np.uint32) for row in rows]
    counts, ends = np.concatenate(held), np.cumsum([len(h) for h in held])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])
    sums = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new))
    totals, firsts = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    totals[order], firsts[order] = sums[np.cumsum(new) - 1], new
    told = [(t, f) for t, f in zip(np.split(totals, ends[:-1]), np.split(firsts, ends[:-1]))]
    return pa.RecordBatch.from_pylist(
        [{"block": row[0], "kind": kind, "part": part, "totals": packed(t),
          "firsts": np.packbits(f).tobytes(), "found": int((f & (t > 0)).sum())}
         for row, (t, f) in zip(rows, told)], _TOLD)


def _sum_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place, rows = None, []
    for batch in batches:
        for block, kind, part, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if (kind, part) != place and rows:
                yield _summed(*place, rows)
                rows = []
            place = kind, part
            rows.append((block, keys, counts))
    if rows:
        yield _summed(*place, rows)


def totals(asked: DataFrame) -> DataFrame:
    """Answer the rows of ``ask``: the ``totals`` of each row's keys over all
    blocks, ``firsts`` (whether no lower block holds the key) and ``found`` (how
    many keys with a total above 0 are first held here). Keys of different
    ``kind`` are counted apart."""
    return (asked.repartition("kind", "part").sortWithinPartitions("kind", "part", "block")
            .mapInArrow(_sum_ranges, "block long, kind int, part long, totals binary, firsts binary, found long"))


def by_block(told: DataFrame) -> DataFrame:
    """One row per block with its answers (``told``) in the order of its keys."""
    return told.groupBy("block").agg(F.sort_array(F.collect_list(
        F.struct("kind", "part", "totals", "firsts"))).alias("told"))


def answers(told: list[dict], kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals and first marks of one block's keys of one kind."""
    mine = [row for row in told or () if row["kind"] == kind]
    counts = [unpacked(row["totals"], np.int64) for row in mine]
    firsts = [np.unpackbits(np.frombuffer(row["firsts"], np.uint8), count=len(c)) for row, c in zip(mine, counts)]
    return (np.concatenate([np.zeros(0, np.int64), *counts]),
            np.concatenate([np.zeros(0, np.uint8), *firsts]).astype(bool))
