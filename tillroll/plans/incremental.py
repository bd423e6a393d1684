"""Keeping the order-feature table current as new invoice lines land.

The store keeps two tables: the clean lines, in groups of neighbouring invoice
numbers, and the orders *before* the Recency median fill, by month.

An update appends the lines it has not seen (by line_id), then refreshes
only what the new lines can change:

* the affected orders (those holding a new line) are rolled up again from
  their lines, found in the groups of their invoice numbers;
* for each touched customer, history can only change from the earliest
  time of an affected order (old or new) onward, so orders before that cut
  are kept as stored and summarised into starting offsets (orders,
  returns, last order time), and history is recomputed for the tail only.

A busy customer (such as the anonymous one) therefore costs the tail of
its history, not all of it, and only the months of such tails are written
again. The Recency median depends on all orders; it is applied when the table
is read, so a moving median never forces a rewrite. Re-running an update after
a stop gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.orders import (ORDER_COLUMNS, ORDER_KEYS, ROLLUP_COLUMNS, add_history,
                                       fill_with_median, orders_with_history, rolled_orders)
from tillroll.plans.part_table import PartTable
from tillroll.session import job_dir, materialize
from tillroll.sources import tables

INVOICES = "invoice_group"
MONTH = "order_month"


def with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(MONTH, F.coalesce(F.date_format("InvoiceDate", "yyyy-MM"), F.lit("undated")))


@dataclass
class OrderFeatureStore:
    """Invoices whose numbers agree but for the last ``group_digits`` digits are
    stored together; credit notes share the groups of other invoices."""

    spark: SparkSession
    root: str
    group_digits: int = 4

    @property
    def lines_table(self) -> PartTable:
        return PartTable(self.spark, f"{self.root}/lines", INVOICES)

    @property
    def orders_table(self) -> PartTable:
        return PartTable(self.spark, f"{self.root}/orders", MONTH)

    def _grouped(self, clean: DataFrame) -> DataFrame:
        number = F.regexp_extract("InvoiceNo", f"([0-9]*)[0-9]{{{self.group_digits}}}$", 1)
        return clean.withColumn(INVOICES, F.concat(F.lit("n"), F.coalesce(number, F.lit(""))))

    def rebuild(self, invoice_lines: DataFrame) -> None:
        """Full build from raw invoice lines (replaces the store)."""
        self.lines_table.replace(self._grouped(clean_lines(invoice_lines)))
        self.orders_table.replace(with_month(orders_with_history(self.lines_table.read())))

    def update(self, new_lines: DataFrame) -> list[str]:
        """Add newly landed raw lines and refresh the orders they change.

        Returns the months written again. Their list and that of the invoice
        groups are collected: one entry for a month, or for thousands of invoices.
        """
        fresh = self._grouped(clean_lines(new_lines))
        # Keys of every new line, seen before or not, so that a re-run after a
        # stop refreshes the same orders.
        keys = materialize(fresh.select(*ORDER_KEYS, INVOICES).distinct())
        groups = [r[0] for r in keys.select(INVOICES).distinct().collect()]
        if not groups:
            return []
        stored_ids = self.lines_table.read(groups).select("line_id")
        self.lines_table.add(fresh.join(stored_ids, "line_id", "left_anti"))
        return self._refresh(self.lines_table.read(groups), keys.select(*ORDER_KEYS))

    def _refresh(self, lines: DataFrame, keys: DataFrame) -> list[str]:
        """Roll up the orders named by ``keys`` again, with all history after them."""
        stored = self.orders_table.read()
        affected = materialize(rolled_orders(lines.join(keys, ORDER_KEYS, "left_semi")))
        old = stored.join(keys, ORDER_KEYS, "left_semi")
        # Cut per touched customer: earliest dated affected order, old or
        # new position; null when every affected order is undated.
        cuts = materialize(affected.select("CustomerID", "InvoiceDate")
                           .unionByName(old.select("CustomerID", "InvoiceDate"))
                           .groupBy("CustomerID").agg(F.min("InvoiceDate").alias("_cut"))
                           .withColumn("_touched", F.lit(True)))

        def marked(orders: DataFrame) -> DataFrame:
            when, touched = F.col("InvoiceDate"), F.coalesce(F.col("_touched"), F.lit(False))
            tail = touched & (when.isNull() | (F.col("_cut").isNotNull() & (when >= F.col("_cut"))))
            return orders.join(cuts, "CustomerID", "left").withColumn("_tail", tail)

        base = (marked(stored).where(F.col("_touched") & ~F.col("_tail")).groupBy("CustomerID").agg(
            F.count(F.lit(1)).alias("_base_orders"),
            F.count_if("IsReturn").alias("_base_returns"),
            F.max("InvoiceDate").alias("_base_last")))
        old_tail = materialize(with_month(marked(stored).where("_tail").select(*ROLLUP_COLUMNS)))
        unchanged = old_tail.drop(MONTH).join(keys, ORDER_KEYS, "left_anti")
        tail = materialize(with_month(add_history(unchanged.unionByName(affected), base=base)))
        months = sorted(r[0] for r in old_tail.select(MONTH).union(tail.select(MONTH)).distinct().collect())
        kept = marked(self.orders_table.read(months)).where(~F.col("_tail")).select(*ORDER_COLUMNS)
        self.orders_table.replace(with_month(kept).unionByName(tail), months)
        return months

    def orders(self) -> DataFrame:
        """The current order table, Recency filled with the median over all orders."""
        return fill_with_median(self.orders_table.read(), "Recency").select(*ORDER_COLUMNS)


def refresh_order_features(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring the order table stored in ``store_dir`` up to date with the lines in
    ``data_dir`` and return it; the first call builds it."""
    store = OrderFeatureStore(spark, store_dir or job_dir(spark, "order_store"))
    lines = tables.invoice_lines(spark, data_dir)
    if store.orders_table.exists():
        store.update(lines)
    else:
        store.rebuild(lines)
    return store.orders()
