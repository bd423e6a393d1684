"""Streaming readers of landing folders.

Upstream systems drop Parquet files into a landing folder (optionally in
``key=value`` sub-folders, such as one per landing day). Files are picked up
in arrival order, at most ``max_files`` per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINE_SCHEMA = (
    "line_id bigint, invoice_no string, stock_code string, description string, "
    "quantity bigint, invoice_date timestamp_ntz, unit_price double, customer_id string, "
    "country string, loaded_at timestamp_ntz")
FEED_SCHEMA = (
    "feed_file string, row_num bigint, invoice_no string, stock_code string, "
    "description string, quantity string, invoice_date string, unit_price string, "
    "customer_id string, country string")


def _stream(spark: SparkSession, landing_dir: str, schema: str, max_files: int | None
            ) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing_dir)


def landed_lines(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream of typed invoice lines landing in ``landing_dir``."""
    return _stream(spark, landing_dir, INVOICE_LINE_SCHEMA, max_files).select(
        "line_id", "invoice_no", "stock_code", "description", "quantity", "invoice_date",
        "unit_price", "customer_id", "country", "loaded_at")


def delivered_feed(spark: SparkSession, landing_dir: str, max_files: int | None = None
                   ) -> DataFrame:
    """Stream of raw feed rows of delivered files."""
    return _stream(spark, landing_dir, FEED_SCHEMA, max_files).select(
        "feed_file", "row_num", "invoice_no", "stock_code", "description", "quantity",
        "invoice_date", "unit_price", "customer_id", "country")
