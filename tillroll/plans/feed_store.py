"""A store of ingested feed rows: typed lines plus a quarantine table.

Ingesting is idempotent: rows whose (feed_file, row_num) is already stored,
in either table, are skipped, so a re-run or a redelivered file adds
nothing twice. Batch and streaming ingestion share this store.

Both tables are partitioned by a hash bucket of ``feed_file``. A delivery
only compares itself with the stored keys of its own buckets, so a
streaming batch of one file reads a small slice of the store instead of
all of it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.feed import FEED_KEYS, TYPED_COLUMNS, distinct_rows, parse_feed
from tillroll.session import delete_path, job_dir, path_exists

TYPED_SCHEMA = ("feed_file string, row_num bigint, invoice_no string, stock_code string, "
                "description string, quantity bigint, invoice_date timestamp_ntz, "
                "unit_price double, customer_id string, country string")
QUARANTINE_SCHEMA = "feed_file string, row_num bigint, bad_fields string, raw_line string"
BUCKET = "feed_bucket"


@dataclass
class FeedStore:
    spark: SparkSession
    root: str
    buckets: int = 64

    @classmethod
    def fresh(cls, spark: SparkSession) -> "FeedStore":
        return cls(spark, job_dir(spark, "feed_store"))

    @property
    def lines_path(self) -> str:
        return f"{self.root}/lines"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("feed_file"), F.lit(self.buckets))

    def _read(self, path: str, schema: str) -> DataFrame:
        if path_exists(self.spark, path):
            return self.spark.read.schema(f"{schema}, {BUCKET} int").parquet(path)
        return self.spark.createDataFrame([], f"{schema}, {BUCKET} int")

    def lines(self) -> DataFrame:
        """Valid typed lines stored so far."""
        return self._read(self.lines_path, TYPED_SCHEMA).select(*TYPED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Quarantined rows stored so far."""
        return self._read(self.quarantine_path, QUARANTINE_SCHEMA).select(
            *FEED_KEYS, "bad_fields", "raw_line")

    def stored_keys(self, buckets: list[int] | None = None) -> DataFrame:
        """Stored (feed_file, row_num) keys, optionally of some buckets only
        (a partition filter, so other buckets are not read)."""
        parts = []
        for path, schema in ((self.lines_path, TYPED_SCHEMA),
                             (self.quarantine_path, QUARANTINE_SCHEMA)):
            df = self._read(path, schema)
            if buckets is not None:
                df = df.where(F.col(BUCKET).isin(buckets))
            parts.append(df.select(*FEED_KEYS))
        return parts[0].unionByName(parts[1])

    def ingest(self, feed_rows: DataFrame) -> None:
        """Append the new rows of a delivery: valid ones to the lines table,
        failing ones to the quarantine.

        The parsed new rows are first written to a staging folder of this
        call, so both appends read a fixed copy and never re-read the store
        tables they are appending to. The delivery's bucket list has at most
        ``buckets`` entries, so collecting it is bounded.
        """
        rows = distinct_rows(feed_rows).withColumn(BUCKET, self._bucket())
        touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        if not touched:
            return
        fresh = rows.join(self.stored_keys(touched), FEED_KEYS, "left_anti")
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        parse_feed(fresh).withColumn(BUCKET, self._bucket()).write.parquet(staging)
        try:
            parsed = self.spark.read.parquet(staging)
            # Rebalancing by bucket lets adaptive execution size the files of
            # each bucket (and split a heavy one) instead of one file per
            # task and bucket.
            (parsed.where(F.col("bad_fields").isNull()).select(*TYPED_COLUMNS, BUCKET)
             .hint("rebalance", BUCKET)
             .write.mode("append").partitionBy(BUCKET).parquet(self.lines_path))
            (parsed.where(F.col("bad_fields").isNotNull())
             .select(*FEED_KEYS, "bad_fields", "raw_line", BUCKET)
             .hint("rebalance", BUCKET)
             .write.mode("append").partitionBy(BUCKET).parquet(self.quarantine_path))
        finally:
            delete_path(self.spark, staging)
