"""Jobs over the clean line table and the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines, rejected_price_lines
from tillroll.operators.orders import order_features
from tillroll.plans.io import persist_result
from tillroll.plans.sql import with_clean
from tillroll.sources import tables


def clean_lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy clean lines of the folder's invoice_lines table."""
    return clean_lines(tables.invoice_lines(spark, data_dir))


def orders_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy order table of the folder's invoice_lines table."""
    return order_features(clean_lines_of(spark, data_dir))


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines and store the clean line table (overwriting)."""
    return persist_result(spark, clean_lines_of(spark, data_dir), "clean_lines", "lines")


def build_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll clean lines up to the 25-column order table and store it."""
    return persist_result(spark, orders_of(spark, data_dir), "order_features", "orders")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cleaning drops for a missing or non-positive price, stored."""
    lines = tables.invoice_lines(spark, data_dir)
    return persist_result(spark, rejected_price_lines(lines), "rejected_lines", "lines")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean lines by line_id, with their position."""
    from tillroll.operators.profiling import preview
    return preview(clean_lines_of(spark, data_dir), n, ["line_id"])


def export_clean_lines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean lines as headed CSV (one file per partition, written in
    parallel) and read them back with their types."""
    from tillroll.session import job_dir
    from tillroll.sources.csv import read_clean_csv, write_csv
    path = f"{job_dir(spark, 'clean_lines_csv')}/csv"
    write_csv(clean_lines_of(spark, data_dir), path)
    return read_clean_csv(spark, path)


CLEAN_INVOICE_LINES_SQL = with_clean(
    "SELECT line_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, "
    "CustomerID, Country, IsReturn, TotalPrice FROM clean")

REJECTED_PRICE_LINES_SQL = """
SELECT line_id, invoice_no, stock_code, quantity, unit_price, customer_id,
       CASE WHEN unit_price IS NULL THEN 'missing_price' WHEN unit_price = 0 THEN 'zero_price'
            ELSE 'negative_price' END AS reason,
       CASE WHEN starts_with(invoice_no, 'C') THEN 'credit'
            WHEN starts_with(invoice_no, 'A') THEN 'adjustment'
            WHEN quantity < 0 THEN 'stock_adjustment' ELSE 'sale' END AS kind
FROM invoice_lines WHERE unit_price IS NULL OR unit_price <= 0"""

PREVIEW_ROWS_SQL = with_clean(
    "SELECT CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS position, * "
    "FROM (SELECT * FROM clean ORDER BY line_id LIMIT 5)")

_ORDER_CTES = """
, o AS (
  SELECT InvoiceNo, CustomerID, Country,
         CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS BasketSize,
         COUNT(DISTINCT StockCode) AS UniqueProducts,
         AVG(UnitPrice) AS AvgPrice, MAX(UnitPrice) AS MaxPrice, MIN(UnitPrice) AS MinPrice,
         COALESCE(SUM(TotalPrice), 0) AS TotalValue,
         CAST(count_if(UnitPrice < 1) AS DOUBLE) / COUNT(*) AS CheapItemShare,
         MAX(InvoiceDate) AS InvoiceDate, bool_or(IsReturn) AS IsReturn
  FROM clean GROUP BY 1, 2, 3),
h AS (
  SELECT *,
    CAST(row_number() OVER w - 1 AS BIGINT) AS PastOrders,
    CAST(COALESCE(SUM(CAST(IsReturn AS INT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS PastReturns,
    lag(InvoiceDate) OVER w AS PrevDate
  FROM o WINDOW w AS (PARTITION BY CustomerID ORDER BY InvoiceDate ASC NULLS LAST, InvoiceNo, Country)),
g AS (
  SELECT *, CAST(CASE WHEN PrevDate IS NOT NULL AND InvoiceDate IS NOT NULL
       THEN date_sub('day', PrevDate, InvoiceDate) END AS DOUBLE) AS gap FROM h)
"""

_ORDER_SELECT = """SELECT InvoiceNo, CustomerID, Country, BasketSize, UniqueProducts, AvgPrice, MaxPrice, MinPrice,
       TotalValue, CheapItemShare, InvoiceDate, IsReturn,
       CASE WHEN abs(BasketSize) = 0 THEN NULL ELSE UniqueProducts / abs(BasketSize) END AS Diversity,
       CAST(month(InvoiceDate) AS INTEGER) AS Month, CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS Weekday,
       CAST(hour(InvoiceDate) AS INTEGER) AS Hour,
       CASE WHEN isodow(InvoiceDate) - 1 IN (5, 6) THEN 1 ELSE 0 END AS IsWeekend,
       CAST(quarter(InvoiceDate) AS INTEGER) AS Quarter,
       PastOrders, PastReturns,
       CASE WHEN PastOrders = 0 THEN NULL ELSE PastReturns / PastOrders END AS ReturnRate,
       PrevDate, COALESCE(gap, (SELECT median(gap) FROM g)) AS Recency,
       CAST(abs(BasketSize) AS BIGINT) AS AbsBasketSize, abs(TotalValue) AS AbsTotalValue
FROM g"""

BUILD_ORDER_FEATURES_SQL = with_clean(_ORDER_CTES + _ORDER_SELECT)

# The order table as a CTE named ``orders``, for SQL of order-based reports.
ORDERS_CTE = _ORDER_CTES.rstrip() + ",\norders AS (" + _ORDER_SELECT + ")\n"
