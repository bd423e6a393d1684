"""A current-score table kept up to date as new score records arrive.

Two Parquet tables partitioned by a hash bucket of the invoice number: the
score history (every record once, by score_id) and the current score per
(model_version, invoice_no). A merge appends unseen records to the history
and recomputes the current rows of the touched buckets only. Merging the
same records again changes nothing, also after a merge that failed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.scores import SCORE_COLUMNS, current_scores
from tillroll.plans.part_table import PartTable

BUCKET = "invoice_bucket"
CURRENT_COLUMNS = [*SCORE_COLUMNS, "rescored"]
CURRENT_SCHEMA = ("score_id bigint, model_version string, invoice_no string, customer_id string, "
                  "country string, score double, scored_at timestamp_ntz, rescored bigint")


@dataclass
class ScoreStore:
    spark: SparkSession
    root: str
    buckets: int = 64

    @property
    def history(self) -> PartTable:
        return PartTable(self.spark, f"{self.root}/history", BUCKET)

    @property
    def latest(self) -> PartTable:
        return PartTable(self.spark, f"{self.root}/current", BUCKET)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64("invoice_no"), F.lit(self.buckets)).cast("string"))

    def current(self) -> DataFrame:
        """The current scores; no rows before the first score is merged."""
        if not self.latest.exists():
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        return self.latest.read()

    def merge(self, scores: DataFrame) -> list[str]:
        """Add score records; returns the refreshed buckets (at most
        ``buckets`` of them, so collecting the list is bounded)."""
        rows = self._bucketed(scores.select(*SCORE_COLUMNS))
        touched = sorted(r[0] for r in rows.select(BUCKET).distinct().collect())
        if not touched:
            return []
        if self.history.exists():
            rows = rows.join(self.history.read(touched).select("score_id"), "score_id", "left_anti")
        self.history.add(rows.dropDuplicates(["score_id"]))
        current = current_scores(self.history.read(touched)).select(*CURRENT_COLUMNS)
        self.latest.replace(self._bucketed(current), touched)
        return touched
