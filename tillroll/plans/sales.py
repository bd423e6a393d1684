"""Sales and return reports over clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, business
from tillroll.plans.lines import clean_lines_of
from tillroll.plans.sql import with_clean


def credit_invoice_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices that are credit notes and their percentage."""
    return business.credit_invoice_share(clean_lines_of(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net, gross and returned value per month."""
    return business.monthly_sales(clean_lines_of(spark, data_dir))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per Monday-start week."""
    return business.weekly_sales(clean_lines_of(spark, data_dir))


def monthly_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line return percentage per month."""
    return business.monthly_return_rate(clean_lines_of(spark, data_dir))


def country_return_rate(spark: SparkSession, data_dir: str, min_lines: int = 1) -> DataFrame:
    """Line return percentage per country, ranked."""
    return business.country_return_rate(clean_lines_of(spark, data_dir), min_lines)


def top_sold_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Best-selling descriptions by units."""
    return business.top_sold_products(clean_lines_of(spark, data_dir), k)


def top_returned_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most-returned descriptions by units."""
    return business.top_returned_products(clean_lines_of(spark, data_dir), k)


def bestseller_return_overlap(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Descriptions on both top lists."""
    return business.bestseller_return_overlap(clean_lines_of(spark, data_dir), k)


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, units returned and return share per stock code."""
    return business.product_return_rate(clean_lines_of(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str, min_pct: float = 1) -> DataFrame:
    """Pairs of products found in at least ``min_pct`` percent of baskets together."""
    return baskets.products_bought_together(clean_lines_of(spark, data_dir), min_pct)


def country_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, invoices, customers and return lines per country and month."""
    return business.country_monthly_sales(clean_lines_of(spark, data_dir))


CREDIT_INVOICE_SHARE_SQL = with_clean("""
SELECT COUNT(DISTINCT InvoiceNo) AS invoices,
       COUNT(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS credit_invoices,
       CASE WHEN COUNT(DISTINCT InvoiceNo) = 0 THEN NULL ELSE 100.0 *
         COUNT(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END)
         / COUNT(DISTINCT InvoiceNo) END AS pct
FROM clean""")

MONTHLY_SALES_SQL = with_clean("""
SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, SUM(TotalPrice) AS sales,
       COALESCE(SUM(CASE WHEN NOT IsReturn THEN TotalPrice END), 0) AS gross_sales,
       COALESCE(SUM(CASE WHEN IsReturn THEN TotalPrice END), 0) AS returned_value
FROM clean WHERE InvoiceDate IS NOT NULL GROUP BY 1""")

WEEKLY_SALES_SQL = with_clean("""
SELECT CAST(date_trunc('week', InvoiceDate) AS DATE) AS week_start, SUM(TotalPrice) AS sales,
       COUNT(DISTINCT InvoiceNo) AS invoices, COUNT(*) AS lines
FROM clean WHERE InvoiceDate IS NOT NULL GROUP BY 1""")

MONTHLY_RETURN_RATE_SQL = with_clean("""
SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, COUNT(*) AS lines,
       count_if(IsReturn) AS return_lines, 100.0 * count_if(IsReturn) / COUNT(*) AS pct
FROM clean WHERE InvoiceDate IS NOT NULL GROUP BY 1""")

COUNTRY_RETURN_RATE_SQL = with_clean("""
SELECT *, CAST(row_number() OVER (ORDER BY pct DESC, Country) AS INTEGER) AS rank FROM (
  SELECT Country, COUNT(*) AS lines, count_if(IsReturn) AS return_lines,
         100.0 * count_if(IsReturn) / COUNT(*) AS pct
  FROM clean GROUP BY 1)""")

TOP_SOLD_PRODUCTS_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY units DESC, Description) AS INTEGER) AS rank,
       Description, units
FROM (SELECT Description, CAST(SUM(Quantity) AS BIGINT) AS units FROM clean
      WHERE NOT IsReturn GROUP BY 1)
ORDER BY units DESC, Description LIMIT 10""")

TOP_RETURNED_PRODUCTS_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY units, Description) AS INTEGER) AS rank,
       Description, units
FROM (SELECT Description, CAST(SUM(Quantity) AS BIGINT) AS units FROM clean
      WHERE IsReturn GROUP BY 1)
ORDER BY units, Description LIMIT 10""")

BESTSELLER_RETURN_OVERLAP_SQL = with_clean("""
, s AS (SELECT Description, units, row_number() OVER (ORDER BY units DESC, Description) AS rk
        FROM (SELECT Description, CAST(SUM(Quantity) AS BIGINT) AS units FROM clean
              WHERE NOT IsReturn GROUP BY 1)),
r AS (SELECT Description, units, row_number() OVER (ORDER BY units, Description) AS rk
      FROM (SELECT Description, CAST(SUM(Quantity) AS BIGINT) AS units FROM clean
            WHERE IsReturn GROUP BY 1))
SELECT s.Description, s.units AS sold_units, CAST(s.rk AS INTEGER) AS sold_rank,
       r.units AS returned_units, CAST(r.rk AS INTEGER) AS returned_rank
FROM s JOIN r USING (Description) WHERE s.rk <= 10 AND r.rk <= 10""")

PRODUCT_RETURN_RATE_SQL = with_clean("""
SELECT StockCode, COUNT(*) AS lines,
       CAST(COALESCE(SUM(CASE WHEN NOT IsReturn THEN Quantity END), 0) AS BIGINT) AS sold_units,
       CAST(COALESCE(-SUM(CASE WHEN IsReturn THEN Quantity END), 0) AS BIGINT) AS returned_units,
       CASE WHEN COALESCE(SUM(CASE WHEN NOT IsReturn THEN Quantity END), 0) > 0
            THEN COALESCE(-SUM(CASE WHEN IsReturn THEN Quantity END), 0)
                 / SUM(CASE WHEN NOT IsReturn THEN Quantity END) END AS return_share
FROM clean GROUP BY 1""")

COUNTRY_MONTHLY_SALES_SQL = with_clean("""
SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, SUM(TotalPrice) AS sales,
       COUNT(DISTINCT InvoiceNo) AS invoices, COUNT(DISTINCT CustomerID) AS customers,
       count_if(IsReturn) AS return_lines
FROM clean WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2""")

PRODUCTS_BOUGHT_TOGETHER_SQL = with_clean("""
, i AS (SELECT DISTINCT InvoiceNo, CustomerID, Country, StockCode FROM clean WHERE NOT IsReturn AND Quantity > 0),
n AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT InvoiceNo, CustomerID, Country FROM i)),
p AS (SELECT StockCode, COUNT(*) AS c FROM i GROUP BY 1),
t AS (SELECT a.StockCode AS pa, b.StockCode AS pb, COUNT(*) AS c
      FROM i a JOIN i b USING (InvoiceNo, CustomerID, Country) WHERE a.StockCode < b.StockCode GROUP BY 1, 2)
SELECT pa AS product_a, pb AS product_b, x.c AS baskets_a, y.c AS baskets_b, t.c AS baskets_both,
       t.c / x.c AS confidence_ab, t.c / y.c AS confidence_ba, t.c * n / (x.c * y.c) AS lift
FROM t JOIN p x ON x.StockCode = pa JOIN p y ON y.StockCode = pb, n WHERE 100 * t.c >= n""")
