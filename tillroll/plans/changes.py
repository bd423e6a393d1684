"""Jobs that apply corrections to invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.changes import apply_line_changes, orphan_changes
from tillroll.plans.io import persist_result
from tillroll.plans.line_store import LineStore
from tillroll.session import job_dir
from tillroll.sources import tables


def upsert_line_changes(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge all corrections into the stored lines and return the current lines.

    ``store_dir`` keeps the lines from call to call; the first one stores them.
    """
    store = LineStore(spark, store_dir or job_dir(spark, "line_store"))
    if not store.table.exists():
        store.load(tables.invoice_lines(spark, data_dir))
    store.merge(tables.line_changes(spark, data_dir))
    return store.lines()


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current lines as a lazy plan (no stored table)."""
    return apply_line_changes(tables.invoice_lines(spark, data_dir),
                              tables.line_changes(spark, data_dir))


def orphan_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes naming no existing line, stored in a side table for follow-up."""
    orphans = orphan_changes(tables.line_changes(spark, data_dir),
                             tables.invoice_lines(spark, data_dir))
    return persist_result(spark, orphans, "orphan_changes", "changes")


UPSERT_LINE_CHANGES_SQL = """
WITH c AS (SELECT * FROM line_changes WHERE line_id IN (SELECT line_id FROM invoice_lines)),
dl AS (SELECT DISTINCT line_id FROM c WHERE op = 'delete'),
q AS (SELECT line_id, arg_max(quantity, (changed_at, change_id)) AS q FROM c
      WHERE op = 'update' AND quantity IS NOT NULL GROUP BY 1),
p AS (SELECT line_id, arg_max(unit_price, (changed_at, change_id)) AS p FROM c
      WHERE op = 'update' AND unit_price IS NOT NULL GROUP BY 1)
SELECT l.line_id, invoice_no, stock_code, description, COALESCE(q.q, l.quantity) AS quantity,
       invoice_date, COALESCE(p.p, l.unit_price) AS unit_price, customer_id, country, loaded_at
FROM invoice_lines l LEFT JOIN q USING (line_id) LEFT JOIN p USING (line_id)
WHERE l.line_id NOT IN (SELECT line_id FROM dl)"""

ORPHAN_LINE_CHANGES_SQL = """
SELECT change_id, line_id, op, changed_at FROM line_changes
WHERE line_id NOT IN (SELECT line_id FROM invoice_lines)"""
