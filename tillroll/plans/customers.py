"""Customer value, segmentation and behaviour reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tillroll.operators import business
from tillroll.plans.io import write_table
from tillroll.plans.lines import ORDERS_CTE, clean_lines_of, orders_of
from tillroll.plans.sql import with_clean
from tillroll.session import job_dir, materialize


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM table stored once: the segment and distribution jobs read it
    several times, and each read would otherwise aggregate all lines."""
    return materialize(business.customer_rfm(clean_lines_of(spark, data_dir)))


def customer_rfm(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return business.customer_rfm(clean_lines_of(spark, data_dir), as_of)


def rfm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary of the three RFM measures."""
    return business.rfm_distribution(_rfm(spark, data_dir))


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate RFM quartiles for very large customer bases."""
    return business.approx_rfm_quantiles(_rfm(spark, data_dir))


def monetary_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, Medium and High spend segments by Monetary tertiles, stored with
    the number of customers per segment."""
    out = job_dir(spark, "monetary_segments")
    write_table(business.monetary_segments(_rfm(spark, data_dir)), f"{out}/segments")
    segments = spark.read.parquet(f"{out}/segments")
    write_table(business.segment_counts(segments), f"{out}/segment_counts")
    return segments


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying customers and their spending by month of first purchase and month since."""
    return business.cohort_retention(clean_lines_of(spark, data_dir))


def customer_timeline(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    """Each customer's orders in time order with their 0-based position and
    the previous order's time (the order the history features use).

    ``ordered`` also sorts the rows by customer and position, for exports; it
    moves the whole table once more.
    """
    orders = orders_of(spark, data_dir)
    timeline = orders.select("CustomerID", F.col("PastOrders").alias("position"), "InvoiceNo",
                             "Country", "InvoiceDate", "PrevDate", "IsReturn")
    return timeline.orderBy("CustomerID", "position") if ordered else timeline


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, spend range and frequency per spend segment."""
    rfm = _rfm(spark, data_dir)
    return business.segment_summary(business.monetary_segments(rfm), rfm)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Named customers with the highest net spend."""
    return business.top_customers(_rfm(spark, data_dir), k)


def customer_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, return orders and active period per named customer."""
    return business.customer_return_profile(orders_of(spark, data_dir))


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in whole days between consecutive orders per named customer."""
    return business.customer_order_gaps(orders_of(spark, data_dir))


def sales_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales by weekday and hour of the order."""
    return business.sales_by_weekday_hour(orders_of(spark, data_dir))


_RFM_CTE = """
, rfm AS (
  SELECT CustomerID,
         CAST(date_sub('day', MAX(InvoiceDate), (SELECT MAX(InvoiceDate) FROM clean)) AS BIGINT) AS Recency,
         COUNT(DISTINCT InvoiceNo) AS Frequency, SUM(TotalPrice) AS Monetary
  FROM clean GROUP BY 1)"""

CUSTOMER_RFM_SQL = with_clean(_RFM_CTE + "\nSELECT * FROM rfm")

RFM_DISTRIBUTION_SQL = with_clean(_RFM_CTE + """
, v AS (SELECT 'Recency' AS measure, CAST(Recency AS DOUBLE) AS x FROM rfm
        UNION ALL SELECT 'Frequency', CAST(Frequency AS DOUBLE) FROM rfm
        UNION ALL SELECT 'Monetary', Monetary FROM rfm)
SELECT measure, COUNT(x) AS count, AVG(x) AS mean, stddev_samp(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       MAX(x) AS max
FROM v GROUP BY measure""")

MONETARY_SEGMENTS_SQL = with_clean(_RFM_CTE + """
, e AS (SELECT quantile_cont(Monetary, 1.0 / 3) AS e1, quantile_cont(Monetary, 2.0 / 3) AS e2 FROM rfm)
SELECT CustomerID, Monetary,
       CASE WHEN Monetary <= e1 THEN 'Low' WHEN Monetary <= e2 THEN 'Medium' ELSE 'High' END AS Segment
FROM rfm, e""")

SEGMENT_SUMMARY_SQL = with_clean(_RFM_CTE + """
, e AS (SELECT quantile_cont(Monetary, 1.0 / 3) AS e1, quantile_cont(Monetary, 2.0 / 3) AS e2 FROM rfm),
s AS (SELECT rfm.*, CASE WHEN Monetary <= e1 THEN 'Low' WHEN Monetary <= e2 THEN 'Medium'
                         ELSE 'High' END AS Segment FROM rfm, e)
SELECT Segment, COUNT(*) AS customers, MIN(Monetary) AS min_monetary, MAX(Monetary) AS max_monetary,
       SUM(Monetary) AS total_monetary, AVG(Frequency) AS mean_frequency,
       MAX(CASE WHEN CustomerID = 'ANONYMOUS' THEN 1 ELSE 0 END) AS anonymous
FROM s GROUP BY 1""")

TOP_CUSTOMERS_SQL = with_clean(_RFM_CTE + """
SELECT CAST(row_number() OVER (ORDER BY Monetary DESC, CustomerID) AS INTEGER) AS rank,
       CustomerID, Monetary, Frequency, Recency
FROM rfm WHERE CustomerID <> 'ANONYMOUS' ORDER BY Monetary DESC, CustomerID LIMIT 10""")

CUSTOMER_RETURN_PROFILE_SQL = with_clean(ORDERS_CTE + """
SELECT CustomerID, COUNT(*) AS orders, count_if(IsReturn) AS return_orders,
       count_if(IsReturn) / COUNT(*) AS return_rate, SUM(TotalValue) AS net_value,
       MIN(InvoiceDate) AS first_order, MAX(InvoiceDate) AS last_order,
       COUNT(DISTINCT Country) AS countries
FROM orders WHERE CustomerID <> 'ANONYMOUS' GROUP BY 1""")

SALES_BY_WEEKDAY_HOUR_SQL = with_clean(ORDERS_CTE + """
SELECT Weekday, Hour, COUNT(*) AS orders, count_if(IsReturn) AS return_orders,
       SUM(TotalValue) AS sales
FROM orders WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2""")

CUSTOMER_ORDER_GAPS_SQL = with_clean(ORDERS_CTE + """
, gg AS (SELECT CustomerID, date_sub('day', PrevDate, InvoiceDate) AS gap FROM orders
         WHERE CustomerID <> 'ANONYMOUS' AND PrevDate IS NOT NULL)
SELECT CustomerID, COUNT(*) AS gaps, AVG(gap) AS mean_gap_days,
       CAST(MIN(gap) AS BIGINT) AS min_gap_days, CAST(MAX(gap) AS BIGINT) AS max_gap_days,
       count_if(COALESCE(gap = 0, false)) AS same_day_gaps
FROM gg GROUP BY 1""")

CUSTOMER_TIMELINE_SQL = with_clean(ORDERS_CTE + """
SELECT CustomerID, PastOrders AS position, InvoiceNo, Country, InvoiceDate, PrevDate, IsReturn
FROM orders""")

COHORT_RETENTION_SQL = with_clean("""
, b AS (SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, TotalPrice FROM clean
        WHERE NOT IsReturn AND InvoiceDate IS NOT NULL AND CustomerID <> 'ANONYMOUS'),
c AS (SELECT CustomerID, MIN(month) AS cohort FROM b GROUP BY 1),
k AS (SELECT cohort, COUNT(*) AS customers FROM c GROUP BY 1),
g AS (SELECT cohort, customers, UNNEST(range(0, 1 + date_diff('month', cohort, (SELECT MAX(month) FROM b)))) AS since
      FROM k),
a AS (SELECT cohort, date_diff('month', cohort, month) AS since, COUNT(DISTINCT CustomerID) AS active,
             SUM(TotalPrice) AS sales FROM b JOIN c USING (CustomerID) GROUP BY 1, 2)
SELECT cohort, CAST(since AS INTEGER) AS months_since, customers, COALESCE(active, 0) AS active,
       COALESCE(active, 0) / customers AS retention, COALESCE(sales, 0) AS sales
FROM g LEFT JOIN a USING (cohort, since)""")
