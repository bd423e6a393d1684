"""A stored invoice-line table that corrections are merged into.

Lines are stored in ranges of ``line_id``, which follows the order of landing.
Corrections mostly name recent lines, so a merge rewrites few ranges. Applying
the same changes again leaves the table unchanged: deleted lines are gone, so
their changes no longer match, and updates set the same values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.changes import apply_line_changes
from tillroll.plans.part_table import PartTable
from tillroll.sources.tables import INVOICE_LINE_COLUMNS

RANGE = "line_range"


@dataclass
class LineStore:
    spark: SparkSession
    root: str
    lines_per_range: int = 1 << 22

    @property
    def table(self) -> PartTable:
        return PartTable(self.spark, f"{self.root}/lines", RANGE)

    def _ranged(self, rows: DataFrame) -> DataFrame:
        number = F.floor(F.col("line_id") / self.lines_per_range).cast("string")
        return rows.withColumn(RANGE, F.coalesce(number, F.lit("none")))

    def load(self, invoice_lines: DataFrame) -> None:
        """Replace the stored table with ``invoice_lines``."""
        self.table.replace(self._ranged(invoice_lines.select(*INVOICE_LINE_COLUMNS)))

    def lines(self) -> DataFrame:
        return self.table.read()

    def merge(self, changes: DataFrame) -> list[str]:
        """Apply changes to the ranges that they name; returns these. The list is
        collected: it has one entry for millions of lines."""
        named = {r[0] for r in self._ranged(changes).select(RANGE).distinct().collect()}
        touched = sorted(named & self.table.parts())
        if touched:
            merged = apply_line_changes(self.table.read(touched), changes)
            self.table.replace(self._ranged(merged), touched)
        return touched
