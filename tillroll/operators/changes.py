"""Applying corrections (updates and deletes) to invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import INVOICE_LINE_COLUMNS

CHANGE_COLUMNS = ["change_id", "line_id", "op", "changed_at"]


def change_summary(changes: DataFrame) -> DataFrame:
    """Net effect of each line's changes in (changed_at, change_id) order.

    A delete removes the line for good, so any delete wins; otherwise each
    field takes its last non-null update. Unknown ops are ignored, and a
    change sent twice changes nothing more. One aggregation per line_id with
    ``max_by`` buffers, so many changes to one line never gather in a task.
    """
    order = F.struct("changed_at", "change_id")
    op = F.col("op")
    upd = op == "update"
    return changes.groupBy("line_id").agg(
        F.bool_or(op == "delete").alias("_deleted"),
        F.max_by(F.col("quantity"), F.when(upd & F.col("quantity").isNotNull(), order))
         .alias("_quantity"),
        F.max_by(F.col("unit_price"), F.when(upd & F.col("unit_price").isNotNull(), order))
         .alias("_unit_price"),
    )


def apply_line_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The current lines: deleted lines removed, updated fields replaced.

    Changes naming no existing line are ignored (a left join from lines).
    The join is on line_id; adaptive execution broadcasts the change
    summary when its measured size is small.
    """
    summary = change_summary(changes)
    joined = lines.join(summary, "line_id", "left")
    kept = joined.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    return kept.select(*[
        F.coalesce(F.col(f"_{c}"), F.col(c)).alias(c) if c in ("quantity", "unit_price")
        else F.col(c)
        for c in INVOICE_LINE_COLUMNS])


def orphan_changes(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Changes whose line_id is not in the lines table.

    Lines without a change leave first, so that few ids are shuffled."""
    ids = lines.select("line_id").join(changes.select("line_id"), "line_id", "left_semi")
    return changes.join(ids, "line_id", "left_anti").select(*CHANGE_COLUMNS)
