"""Reading the input tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES = "invoice_lines"
INVOICE_FEED = "invoice_feed"
LINE_CHANGES = "line_changes"
RETURN_SCORES = "return_scores"

# Columns of the typed invoice line table, in table order.
INVOICE_LINE_COLUMNS = [
    "line_id", "invoice_no", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country", "loaded_at",
]

# The eight line fields that a delivered CSV row carries, in file order.
LINE_FIELDS = [
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVOICE_LINES)


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVOICE_FEED)


def line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINE_CHANGES)


def return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RETURN_SCORES)
