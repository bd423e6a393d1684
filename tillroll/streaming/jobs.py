"""Streaming jobs over landed invoice lines and delivered feed files.

Each ``start_*`` function starts a query and returns it; ``trigger``
defaults to processing everything available and then stopping, which is
how a scheduled catch-up run works. Each ``*_table`` function reads the
job's result as a batch DataFrame.

State: none of the queries keeps any. The aggregating jobs store what each batch
adds per order or invoice-day and merge these partial sums when read, so late lines
count however late they are, and a stream that has run for years starts as fast as a
new one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import day_of
from tillroll.operators.cleaning import CLEAN_COLUMNS, clean_lines
from tillroll.operators.orders import ORDER_KEYS
from tillroll.plans.feed_store import FeedStore
from tillroll.streaming.changelog import PartialSums
from tillroll.streaming.sources import delivered_feed, landed_lines

CATCH_UP = {"availableNow": True}
# Micro-batches between changelog snapshots.
COMPACT_EVERY = 50


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or CATCH_UP))


def _store_sums(log: PartialSums, partial: Callable[[DataFrame], DataFrame]):
    """foreachBatch function: store the batch's partial sums and a snapshot of all
    every few batches."""
    def store(batch: DataFrame, epoch_id: int) -> None:
        log.append(partial(batch), epoch_id)
        if epoch_id and epoch_id % COMPACT_EVERY == 0:
            log.compact(batch.sparkSession, epoch_id)
    return store


# Clean lines -------------------------------------------------------------

def start_clean_lines(spark: SparkSession, landing_dir: str, out_dir: str,
                      trigger: dict | None = None, max_files: int | None = None
                      ) -> StreamingQuery:
    """Clean each landed line and append it to a Parquet table.

    The file sink commits each batch in its own log, so a restart after a
    failure never writes a line twice.
    """
    cleaned = clean_lines(landed_lines(spark, landing_dir, max_files))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_dir}/table")
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return _trigger(writer, trigger).start()


def clean_lines_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed clean lines (the sink log hides files of failed batches)."""
    return spark.read.parquet(f"{out_dir}/table").select(*CLEAN_COLUMNS)


# Daily sales -------------------------------------------------------------

def _daily_sums(out_dir: str) -> PartialSums:
    return PartialSums(f"{out_dir}/invoice_days", ["day", "InvoiceNo"], ["day"],
                       {"sales": "sum", "lines": "sum", "return_lines": "sum"})


def _daily_rollup(current: DataFrame) -> DataFrame:
    return current.groupBy("day").agg(
        F.sum("sales").alias("sales"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("return_lines").cast("bigint").alias("return_lines"))


def start_daily_sales(spark: SparkSession, landing_dir: str, out_dir: str,
                      trigger: dict | None = None, max_files: int | None = None
                      ) -> StreamingQuery:
    """Keep net sales per invoice day current as lines land.

    Partial sums are kept per day and invoice, so that distinct invoices per day
    stay exact. After each batch the touched days are merged again (partition-pruned
    by day) and overwritten in the daily table, so late lines update the day they
    belong to.
    """
    # Only these columns are read from the landed files.
    clean = clean_lines(landed_lines(spark, landing_dir, max_files)).select(
        "InvoiceNo", "InvoiceDate", "TotalPrice", "IsReturn")
    log = _daily_sums(out_dir)
    daily_path = f"{out_dir}/daily"

    def per_invoice(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("InvoiceDate").isNotNull())
                .groupBy(day_of("InvoiceDate").alias("day"), "InvoiceNo")
                .agg(F.sum("TotalPrice").alias("sales"),
                     F.count(F.lit(1)).alias("lines"),
                     F.count_if("IsReturn").alias("return_lines")))

    store = _store_sums(log, per_invoice)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        store(batch, epoch_id)
        days = [date.fromisoformat(day) for day in log.touched(batch.sparkSession, epoch_id)]
        if not days:
            return
        touched = log.current(batch.sparkSession, F.col("day").isin(days))
        (_daily_rollup(touched).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(daily_path))

    writer = (clean.writeStream.foreachBatch(publish)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return _trigger(writer, trigger).start()


def daily_sales_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily sales: day, sales, lines, invoices, return_lines."""
    daily = spark.read.parquet(f"{out_dir}/daily")
    return daily.select(F.col("day").cast("date").alias("day"), "sales", "lines", "invoices",
                        "return_lines")


# Order totals ------------------------------------------------------------

def _order_sums(out_dir: str) -> PartialSums:
    return PartialSums(f"{out_dir}/orders", ORDER_KEYS, measures={
        "lines": "sum", "BasketSize": "sum", "TotalValue": "sum", "InvoiceDate": "max", "IsReturn": "bool_or",
        "last_loaded_at": "max"})


def _order_totals(lines: DataFrame) -> DataFrame:
    return lines.dropna(subset=ORDER_KEYS).groupBy(*ORDER_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("BasketSize"),
        F.sum("TotalPrice").alias("TotalValue"),
        F.max("InvoiceDate").alias("InvoiceDate"),
        F.bool_or("IsReturn").alias("IsReturn"),
        F.max("loaded_at").alias("last_loaded_at"))


def start_order_totals(spark: SparkSession, landing_dir: str, out_dir: str,
                       trigger: dict | None = None, max_files: int | None = None
                       ) -> StreamingQuery:
    """Maintain per-order basket totals as lines land."""
    cleaned = clean_lines(landed_lines(spark, landing_dir, max_files), keep=("loaded_at",))
    writer = (cleaned.writeStream
              .foreachBatch(_store_sums(_order_sums(out_dir), _order_totals))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return _trigger(writer, trigger).start()


def order_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _order_sums(out_dir).current(spark)


# Customer state ----------------------------------------------------------

def _customer_sums(out_dir: str) -> PartialSums:
    return PartialSums(f"{out_dir}/customer_orders", ["CustomerID", "InvoiceNo", "Country"],
                       measures={"has_return": "bool_or", "net_value": "sum", "last_order": "max"})


def _customer_orders(lines: DataFrame) -> DataFrame:
    return lines.groupBy("CustomerID", "InvoiceNo", "Country").agg(
        F.bool_or("IsReturn").alias("has_return"),
        F.sum("TotalPrice").alias("net_value"),
        F.max("InvoiceDate").alias("last_order"))


def start_customer_state(spark: SparkSession, landing_dir: str, out_dir: str,
                         trigger: dict | None = None, max_files: int | None = None
                         ) -> StreamingQuery:
    """Keep per-customer order and return counts current as lines land.

    Partial sums are kept per customer, invoice and country, so that distinct orders
    stay exact; the per-customer table is their roll-up, read with
    :func:`customer_state_table`.
    """
    cleaned = clean_lines(landed_lines(spark, landing_dir, max_files))
    writer = (cleaned.writeStream
              .foreachBatch(_store_sums(_customer_sums(out_dir), _customer_orders))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return _trigger(writer, trigger).start()


def customer_state_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """orders, return_orders, net_value and last_order per customer."""
    current = _customer_sums(out_dir).current(spark)
    return current.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("has_return").alias("return_orders"),
        F.sum("net_value").alias("net_value"),
        F.max("last_order").alias("last_order"))


# Feed ingestion ----------------------------------------------------------

def start_feed_ingest(spark: SparkSession, landing_dir: str, out_dir: str,
                      trigger: dict | None = None, max_files: int | None = 1
                      ) -> StreamingQuery:
    """Validate delivered feed files as they arrive, one file per batch by
    default; valid rows go to the typed lines table and failing rows to the
    quarantine. The store skips rows it already holds, so redelivered files
    and replayed batches add nothing twice."""
    store = FeedStore(spark, f"{out_dir}/store")
    writer = (delivered_feed(spark, landing_dir, max_files).writeStream
              .foreachBatch(lambda b, e: store.ingest(b))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return _trigger(writer, trigger).start()


def feed_store(spark: SparkSession, out_dir: str) -> FeedStore:
    return FeedStore(spark, f"{out_dir}/store")
