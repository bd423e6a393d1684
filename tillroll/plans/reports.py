"""Operational reports over the raw invoice lines and the delivered feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import feed, reports
from tillroll.plans.sql import BLANK_RE
from tillroll.sources import tables


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late lines land relative to their invoice time, per landing day."""
    return reports.late_arrivals(tables.invoice_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating another line exactly apart from their load id."""
    return reports.duplicate_lines(tables.invoice_lines(spark, data_dir))


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes sold under more than one description text."""
    return reports.description_variants(tables.invoice_lines(spark, data_dir))


def customer_multi_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers buying under more than one country."""
    return reports.multi_country_customers(tables.invoice_lines(spark, data_dir))


def service_code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of postage, manual, discount and other non-product lines."""
    return reports.service_code_lines(tables.invoice_lines(spark, data_dir))


def return_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mix of credits, adjustments and price faults among return lines,
    to see adjustments drift into returns."""
    return reports.return_reasons(tables.invoice_lines(spark, data_dir))


def feed_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files whose rows arrived more than once."""
    return feed.redelivery_report(tables.invoice_feed(spark, data_dir))


def ingest_invoice_feed(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Parse and validate the delivered rows; store valid typed lines and the
    quarantine side by side, and return the typed lines. ``store_dir`` keeps
    both from call to call."""
    from tillroll.plans.feed_store import FeedStore
    store = FeedStore(spark, store_dir) if store_dir else FeedStore.fresh(spark)
    store.ingest(tables.invoice_feed(spark, data_dir))
    return store.lines()


def quarantine_feed_rows(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Distinct delivered rows that fail validation, with the failing fields,
    appended to the quarantine table that ``store_dir`` keeps from call to call."""
    from tillroll.plans.feed_store import FeedStore
    store = FeedStore(spark, store_dir) if store_dir else FeedStore.fresh(spark)
    store.ingest(tables.invoice_feed(spark, data_dir))
    return store.quarantine()


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day, COUNT(*) AS landed,
  count_if(invoice_date IS NULL) AS undated,
  count_if(loaded_at > invoice_date + INTERVAL 24 HOUR) AS late,
  MAX(date_sub('microsecond', invoice_date, loaded_at) / 3.6e9) AS max_lag_hours,
  COUNT(DISTINCT CASE WHEN loaded_at > invoice_date + INTERVAL 24 HOUR
                      THEN CAST(invoice_date AS DATE) END) AS late_invoice_days
FROM invoice_lines GROUP BY 1"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT MIN(line_id) AS first_line_id, COUNT(*) AS copies, invoice_no, stock_code, quantity,
       (COUNT(*) - 1) * quantity * unit_price AS extra_value
FROM invoice_lines
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
         country, loaded_at
HAVING COUNT(*) >= 2"""

DESCRIPTION_VARIANTS_SQL = f"""
WITH d AS (
  SELECT stock_code, description, COUNT(*) AS n FROM invoice_lines
  WHERE description IS NOT NULL AND NOT regexp_matches(description, {BLANK_RE})
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rk,
             COUNT(*) OVER (PARTITION BY stock_code) AS variants,
             SUM(n) OVER (PARTITION BY stock_code) AS lines FROM d)
SELECT stock_code, variants, CAST(lines AS BIGINT) AS lines, description AS main_description,
       n / lines AS main_share
FROM r WHERE rk = 1 AND variants >= 2"""

CUSTOMER_MULTI_COUNTRY_SQL = """
WITH d AS (
  SELECT regexp_replace(customer_id, '\\.0$', '') AS customer_id, country, COUNT(*) AS n
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS rk,
             COUNT(*) OVER (PARTITION BY customer_id) AS countries,
             SUM(n) OVER (PARTITION BY customer_id) AS total FROM d)
SELECT customer_id, countries, country AS main_country, CAST(total - n AS BIGINT) AS other_lines
FROM r WHERE rk = 1 AND countries >= 2"""

SERVICE_CODE_LINES_SQL = """
SELECT stock_code, COUNT(*) AS lines,
       COUNT(DISTINCT regexp_replace(customer_id, '\\.0$', '')) AS customers,
       SUM(quantity * unit_price) AS net_value, count_if(unit_price <= 0) AS priced_le0
FROM invoice_lines WHERE regexp_matches(stock_code, '^[^0-9]') GROUP BY 1"""

RETURN_REASON_MIX_SQL = """
WITH r AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, quantity,
    CASE left(invoice_no, 1) WHEN 'C' THEN 'credit' WHEN 'c' THEN 'lower_case_credit'
         WHEN 'A' THEN 'adjustment' ELSE 'stock_adjustment' END AS note_kind,
    CASE WHEN unit_price > 0 THEN 'accepted' WHEN unit_price = 0 THEN 'zero_price'
         WHEN unit_price < 0 THEN 'negative_price' ELSE 'missing_price' END AS price_kind
  FROM invoice_lines WHERE left(invoice_no, 1) IN ('C', 'c', 'A') OR quantity < 0)
SELECT month, note_kind, price_kind, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY month) AS share
FROM r GROUP BY month, note_kind, price_kind"""

FEED_REDELIVERY_REPORT_SQL = """
WITH r AS (SELECT feed_file, row_num, COUNT(*) AS c FROM invoice_feed GROUP BY 1, 2)
SELECT feed_file, COUNT(*) AS rows, SUM(c) AS stored_rows, count_if(c > 1) AS repeated_rows,
       MAX(c) AS copies
FROM r GROUP BY 1 HAVING count_if(c > 1) > 0"""

_FEED_PARSE_CTE = """
d AS (SELECT DISTINCT * FROM invoice_feed),
n AS (
  SELECT feed_file, row_num, description AS desc_raw,
    CASE WHEN trim(invoice_no, ' ') IN ('', 'NA', 'N/A') THEN NULL ELSE trim(invoice_no, ' ') END AS inv,
    CASE WHEN trim(stock_code, ' ') IN ('', 'NA', 'N/A') THEN NULL ELSE trim(stock_code, ' ') END AS stock,
    CASE WHEN trim(description, ' ') IN ('', 'NA', 'N/A') THEN NULL ELSE trim(description, ' ') END AS descr,
    CASE WHEN trim(quantity, ' ') IN ('', 'NA', 'N/A') THEN NULL ELSE trim(quantity, ' ') END AS qty,
    CASE WHEN trim(invoice_date, ' ') IN ('', 'NA', 'N/A') THEN NULL ELSE trim(invoice_date, ' ') END AS dt,
    CASE WHEN trim(unit_price, ' ') IN ('', 'NA', 'N/A') THEN NULL ELSE trim(unit_price, ' ') END AS price,
    CASE WHEN trim(customer_id, ' ') IN ('', 'NA', 'N/A') THEN NULL ELSE trim(customer_id, ' ') END AS cust,
    CASE WHEN trim(country, ' ') IN ('', 'NA', 'N/A') THEN NULL ELSE trim(country, ' ') END AS ctry,
    concat_ws('|', coalesce(invoice_no, ''), coalesce(stock_code, ''), coalesce(description, ''),
              coalesce(quantity, ''), coalesce(invoice_date, ''), coalesce(unit_price, ''),
              coalesce(customer_id, ''), coalesce(country, '')) AS raw_line
  FROM d),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(qty, '^-?[0-9]+(\\.0)?$')
         THEN TRY_CAST(regexp_replace(qty, '\\.0$', '') AS BIGINT) END AS q,
    CASE WHEN regexp_matches(dt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$')
           THEN try_strptime(dt, '%m/%d/%Y %H:%M')
         WHEN regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
           THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS t,
    CASE WHEN regexp_matches(price, '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(price AS DOUBLE) END AS pr,
    CASE WHEN regexp_matches(cust, '^[0-9]+(\\.0)?$') THEN regexp_replace(cust, '\\.0$', '') END AS c
  FROM n),
v AS (
  SELECT *, concat_ws(',',
    CASE WHEN inv IS NULL THEN 'invoice_no' END, CASE WHEN stock IS NULL THEN 'stock_code' END,
    CASE WHEN q IS NULL THEN 'quantity' END,
    CASE WHEN dt IS NOT NULL AND t IS NULL THEN 'invoice_date' END,
    CASE WHEN price IS NOT NULL AND pr IS NULL THEN 'unit_price' END,
    CASE WHEN cust IS NOT NULL AND c IS NULL THEN 'customer_id' END) AS bad
  FROM p)"""

INGEST_INVOICE_FEED_SQL = f"""
WITH {_FEED_PARSE_CTE}
SELECT feed_file, row_num, inv AS invoice_no, stock AS stock_code,
  CASE WHEN descr IS NULL OR regexp_matches(desc_raw, {BLANK_RE}) THEN NULL ELSE desc_raw END AS description,
  q AS quantity, CAST(t AS TIMESTAMP) AS invoice_date, pr AS unit_price, c AS customer_id,
  ctry AS country
FROM v WHERE bad = ''"""

QUARANTINE_FEED_ROWS_SQL = f"""
WITH {_FEED_PARSE_CTE}
SELECT feed_file, row_num, bad AS bad_fields, raw_line FROM v WHERE bad <> ''"""
