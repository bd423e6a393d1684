"""A replay-safe changelog of keyed rows written by a streaming query.

A stateful aggregation in update mode emits, per micro-batch, the keys whose
value changed. Each batch is appended tagged with its batch id
(``_epoch``); the current table is the row of the highest batch id per key.
If a batch is replayed after a failure, Spark emits the same rows again for
the same id, so the current table is unchanged.

Compaction keeps reads bounded as the log grows: :meth:`Changelog.compact`
writes the current rows as a snapshot into a new folder named after the
last batch it covers, and readers combine the newest complete snapshot
with the log batches after it only: every log file holds one batch, so
Parquet statistics let the ``_epoch`` filter skip older files.
Nothing is overwritten, so a compaction cut short leaves no trace that
readers would use.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import list_dirs, path_exists

EPOCH = "_epoch"


@dataclass
class Changelog:
    path: str
    keys: Sequence[str]
    partition_by: Sequence[str] = field(default_factory=tuple)

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def snapshot_root(self) -> str:
        return f"{self.path}/snapshots"

    def append(self, batch: DataFrame, epoch_id: int) -> None:
        (self._gathered(batch).withColumn(EPOCH, F.lit(int(epoch_id))).write.mode("append")
         .partitionBy(*self.partition_by).parquet(self.log_path))

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.log_path)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rows of one partition side by side, so that not every task writes a file
        for every partition."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _latest_snapshot(self, spark: SparkSession) -> tuple[int, str] | None:
        """(last batch id, folder) of the newest snapshot whose write completed."""
        best = None
        for name in list_dirs(spark, self.snapshot_root):
            epoch = int(name.split("-")[0])
            folder = f"{self.snapshot_root}/{name}"
            if path_exists(spark, f"{folder}/_SUCCESS") and (best is None or epoch > best[0]):
                best = (epoch, folder)
        return best

    def _rows(self, spark: SparkSession, where: F.Column | None) -> DataFrame:
        log = spark.read.parquet(self.log_path)
        snap = self._latest_snapshot(spark)
        if snap is not None:
            log = log.where(F.col(EPOCH) > F.lit(snap[0]))
            stored = spark.read.parquet(snap[1]).withColumn(EPOCH, F.lit(snap[0]))
            log = stored.unionByName(log.select(*stored.columns))
        if where is not None:
            log = log.where(where)
        return log

    def current(self, spark: SparkSession, where: F.Column | None = None) -> DataFrame:
        """One row per key (one aggregation; ``where`` prunes partitions)."""
        return self._merged(self._rows(spark, where))

    def _merged(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != EPOCH]
        latest = F.max_by(F.struct(*values), F.col(EPOCH))
        return rows.groupBy(*self.keys).agg(latest.alias("_v")).select(*self.keys, "_v.*")

    def compact(self, spark: SparkSession, last: int | None = None) -> int | None:
        """Snapshot the current rows up to batch ``last`` (looked up in the log if
        not given); returns the last batch id covered."""
        if not self.exists(spark):
            return None
        if last is None:
            last = spark.read.parquet(self.log_path).agg(F.max(EPOCH)).collect()[0][0]
        if last is None:
            return None
        snap = self._latest_snapshot(spark)
        if snap is not None and snap[0] >= last:
            return snap[0]
        current = self._merged(self._rows(spark, F.col(EPOCH) <= F.lit(int(last))))
        folder = f"{self.snapshot_root}/{int(last)}-{uuid.uuid4().hex[:8]}"
        self._gathered(current).write.partitionBy(*self.partition_by).parquet(folder)
        return int(last)


@dataclass
class PartialSums(Changelog):
    """A log of what every batch adds to the rows of its keys, merged on read.

    ``measures`` names the function that merges each value: ``sum``, ``max`` or
    ``bool_or``. The stream itself then keeps no state, however many keys it has seen.
    Every batch has a folder of its own, so a replayed batch replaces what it wrote
    before and counts once.
    """

    measures: dict[str, str] = field(default_factory=dict)

    def append(self, batch: DataFrame, epoch_id: int) -> None:
        (self._gathered(batch).write.mode("overwrite").partitionBy(*self.partition_by)
         .parquet(f"{self.log_path}/{EPOCH}={int(epoch_id)}"))

    def touched(self, spark: SparkSession, epoch_id: int) -> list[str]:
        """Values of the partition column for which one batch added rows."""
        return [name.split("=", 1)[1] for name in list_dirs(spark, f"{self.log_path}/{EPOCH}={int(epoch_id)}")
                if "=" in name]

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*(
            getattr(F, merge)(name).alias(name) for name, merge in self.measures.items()))
