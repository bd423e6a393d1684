"""The daily run: delivered feed rows and line corrections into lines and orders.

Five tables change together (``TableGroup``), so a run that fails midway can simply be
repeated:

* ``lines``: every line ever taken in, typed, by groups of invoice numbers. Deleted
  lines stay marked, so that their corrections still find them;
* ``orders``: the order table before the Recency median, by month;
* ``received``: which feed rows are known, and ``quarantine``: those that failed
  validation, both by hash of the feed file;
* ``orphan_changes``: corrections that name no line, by month.

A run reads two or three narrow columns of all lines to find what corrections name, and
otherwise only the parts it changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import ANONYMOUS, customer_key
from tillroll.operators.changes import CHANGE_COLUMNS, change_summary
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.feed import FEED_KEYS, distinct_rows, parse_feed
from tillroll.operators.orders import ORDER_KEYS, orders_with_history
from tillroll.plans.changes import UPSERT_LINE_CHANGES_SQL
from tillroll.plans.incremental import INVOICES, MONTH, OrderFeatureStore, with_month
from tillroll.plans.lines import BUILD_ORDER_FEATURES_SQL
from tillroll.plans.part_table import PartTable, TableGroup
from tillroll.plans.reports import INGEST_INVOICE_FEED_SQL
from tillroll.session import job_dir, materialize
from tillroll.sources import tables
from tillroll.sources.tables import INVOICE_LINE_COLUMNS, LINE_FIELDS

FEED_PART = "feed_part"
FEED_PARTS = 64
CHANGE_MONTH = "change_month"
STORED_COLUMNS = [*INVOICE_LINE_COLUMNS, *FEED_KEYS, "deleted"]


def _order_keys(lines: DataFrame) -> DataFrame:
    """The orders that raw lines belong to, whether cleaning keeps the lines or not."""
    return lines.select(F.col("invoice_no").alias("InvoiceNo"),
                        F.coalesce(customer_key("customer_id"), F.lit(ANONYMOUS)).alias("CustomerID"),
                        F.col("country").alias("Country"))


@dataclass
class DailyStore(OrderFeatureStore):
    """An order store whose tables change as one group."""

    def __post_init__(self) -> None:
        self.group = TableGroup(self.spark, self.root)

    @property
    def lines_table(self) -> PartTable:
        return self.group.table("lines", INVOICES)

    @property
    def orders_table(self) -> PartTable:
        return self.group.table("orders", MONTH)

    @property
    def received(self) -> PartTable:
        return self.group.table("received", FEED_PART)

    @property
    def quarantine(self) -> PartTable:
        return self.group.table("quarantine", FEED_PART)

    @property
    def orphan_changes(self) -> PartTable:
        return self.group.table("orphan_changes", CHANGE_MONTH)

    def lines(self) -> DataFrame:
        """The current lines; those from the feed have no ``line_id``."""
        return self.lines_table.read().where("not deleted").drop("deleted")

    def _groups(self, keys: DataFrame) -> list[str]:
        """Invoice groups of orders: one entry for thousands of invoices."""
        return [r[0] for r in self._grouped(keys).select(INVOICES).distinct().collect()]

    def _stored(self, lines: DataFrame) -> DataFrame:
        return self._grouped(lines.withColumn("InvoiceNo", F.col("invoice_no"))).select(*STORED_COLUMNS, INVOICES)

    def _merged(self, lines: DataFrame, summary: DataFrame) -> DataFrame:
        """Lines with their corrections; deleted ones stay, marked."""
        return self._stored(lines.join(summary, "line_id", "left").withColumns({
            "quantity": F.coalesce("_quantity", "quantity"), "unit_price": F.coalesce("_unit_price", "unit_price"),
            "deleted": F.col("deleted") | F.coalesce("_deleted", F.lit(False))}))

    def _open(self, invoice_lines: DataFrame, changes: DataFrame) -> None:
        """Store the first lines with their corrections already in them, so that they
        are written once."""
        self.lines_table.replace(self._merged(invoice_lines.withColumns({
            "feed_file": F.lit(None).cast("string"), "row_num": F.lit(None).cast("long"), "deleted": F.lit(False)}),
            change_summary(changes)))
        self._note_orphans(changes, self.lines_table.read())

    def _correct(self, changes: DataFrame) -> DataFrame:
        """Apply corrections; returns the orders whose lines they alter."""
        summary = materialize(change_summary(changes))
        known = self.lines_table.read().where("line_id is not null")
        self._note_orphans(changes, known)
        alters = ~F.col("deleted") & (
            F.col("_deleted") | ~F.coalesce("_quantity", "quantity").eqNullSafe(F.col("quantity"))
            | ~F.coalesce("_unit_price", "unit_price").eqNullSafe(F.col("unit_price")))
        keys = materialize(_order_keys(known.join(summary, "line_id").where(F.coalesce(alters, F.lit(False)))).distinct())
        groups = self._groups(keys)
        if groups:
            self.lines_table.replace(self._merged(self.lines_table.read(groups), summary), groups)
        return keys

    def _note_orphans(self, changes: DataFrame, known: DataFrame) -> None:
        named = known.select("line_id").join(changes.select("line_id"), "line_id", "left_semi")
        orphans = changes.join(named, "line_id", "left_anti").select(*CHANGE_COLUMNS)
        if self.orphan_changes.exists():
            orphans = orphans.join(self.orphan_changes.read().select("change_id"), "change_id", "left_anti")
        orphans = materialize(orphans.select(*CHANGE_COLUMNS, F.date_format("changed_at", "yyyy-MM").alias(CHANGE_MONTH)))
        if not orphans.isEmpty() or not self.orphan_changes.exists():
            self.orphan_changes.add(orphans)

    def _deliver(self, feed: DataFrame) -> DataFrame:
        """Take in feed rows not received before; returns the orders of their lines."""
        part = F.concat(F.lit("f"), F.pmod(F.xxhash64("feed_file"), F.lit(FEED_PARTS)))
        rows = distinct_rows(feed).withColumn(FEED_PART, part)
        if self.received.exists():
            parts = [r[0] for r in rows.select(FEED_PART).distinct().collect()]
            rows = rows.join(self.received.read(parts), FEED_KEYS, "left_anti")
        parsed = materialize(parse_feed(rows).withColumn(FEED_PART, part))
        lines = parsed.where("bad_fields is null").select(
            F.lit(None).cast("long").alias("line_id"), *LINE_FIELDS, F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
            *FEED_KEYS, F.lit(False).alias("deleted"))
        if not parsed.isEmpty() or not self.received.exists():
            self.received.add(parsed.select(*FEED_KEYS, FEED_PART))
            self.quarantine.add(parsed.where("bad_fields is not null").select(
                *FEED_KEYS, "bad_fields", "raw_line", FEED_PART))
            self.lines_table.add(self._stored(lines))
        return _order_keys(lines).distinct()

    def run(self, invoice_lines: DataFrame, changes: DataFrame, feed: DataFrame) -> None:
        """Take in one delivery. ``invoice_lines`` are the opening lines, read only
        while the store is empty."""
        with self.group.change():
            if not self.lines_table.exists():
                self._open(invoice_lines, changes)
                self._deliver(feed)
                self.orders_table.replace(with_month(orders_with_history(clean_lines(self.lines()))))
                return
            keys = materialize(self._correct(changes).union(self._deliver(feed)).distinct())
            groups = self._groups(keys)
            if groups:
                current = self.lines_table.read(groups).where("not deleted")
                self._refresh(clean_lines(current), keys)


def daily_feed_to_orders(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Take the folder's feed rows and corrections into the tables kept in
    ``store_dir`` and return the order table. The first run opens the store with
    ``invoice_lines``; running again on the same inputs changes nothing."""
    store = DailyStore(spark, store_dir or job_dir(spark, "daily_store"))
    store.run(tables.invoice_lines(spark, data_dir), tables.line_changes(spark, data_dir),
              tables.invoice_feed(spark, data_dir))
    return store.orders()


# Corrected and delivered lines as one line table, rolled up at once. Delivered lines
# may lack a country and then belong to no order.
DAILY_FEED_TO_ORDERS_SQL = f"""
WITH corrected AS ({UPSERT_LINE_CHANGES_SQL}), delivered AS ({INGEST_INVOICE_FEED_SQL}),
all_lines AS (SELECT * FROM corrected UNION ALL BY NAME SELECT * EXCLUDE (feed_file, row_num) FROM delivered
              WHERE country IS NOT NULL),
""" + BUILD_ORDER_FEATURES_SQL.removeprefix("WITH ").replace("FROM invoice_lines", "FROM all_lines")
