"""Data-quality and profiling jobs over the raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import customer_key
from tillroll.operators import profiling, quality
from tillroll.operators.cleaning import RAW_FIELD_NAMES, clean_lines, raw_lines
from tillroll.plans.io import write_table
from tillroll.plans.sql import BLANK_RE, with_clean
from tillroll.session import job_dir
from tillroll.sources import tables
from tillroll.sources.csv import write_csv

CLEAN_FIELD_NAMES = [*RAW_FIELD_NAMES, "IsReturn", "TotalPrice"]


def quality_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """The 19-metric raw-versus-clean comparison (15 metrics exist for raw)."""
    raw_m = quality.quality_metrics(raw, RAW_FIELD_NAMES)
    clean_m = quality.quality_metrics(clean, CLEAN_FIELD_NAMES)
    return quality.compare_quality(raw_m, clean_m)


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Compare quality metrics of raw and clean lines, save the comparison as
    one headed CSV (ordinal order) and the column profiles of both tables."""
    lines = tables.invoice_lines(spark, data_dir)
    raw = raw_lines(lines)
    clean = clean_lines(lines).select(*CLEAN_FIELD_NAMES)
    out = out_dir or job_dir(spark, "quality_report")
    report = quality_report(raw, clean)
    write_table(report, f"{out}/comparison_table")
    stored = spark.read.parquet(f"{out}/comparison_table")
    write_csv(stored.orderBy("ordinal"), f"{out}/comparison_csv", single_file=True)
    for name, df in (("raw", raw), ("clean", clean)):
        write_table(profiling.profile_columns(df, distinct=False).drop("distinct_values"),
                    f"{out}/profile_{name}")
    return stored


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null, null and distinct counts of every raw column."""
    return profiling.profile_columns(tables.invoice_lines(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of quantity, unit_price, invoice_date and loaded_at."""
    lines = tables.invoice_lines(spark, data_dir)
    return profiling.describe(lines, ["quantity", "unit_price", "invoice_date", "loaded_at"])


def monthly_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw defect counts per month of invoice time."""
    return quality.monthly_quality(tables.invoice_lines(spark, data_dir))


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers, products and invoices, raw and clean."""
    lines = tables.invoice_lines(spark, data_dir)
    raw = quality.distinct_entity_counts(
        lines.select(customer_key("customer_id").alias("c"), "stock_code", "invoice_no"),
        "c", "stock_code", "invoice_no", "raw")
    clean = quality.distinct_entity_counts(clean_lines(lines), "CustomerID", "StockCode",
                                           "InvoiceNo", "clean")
    return raw.unionByName(clean)


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly distinct customers, products and invoices."""
    return quality.approx_monthly_entities(tables.invoice_lines(spark, data_dir))


def _metric_sql(prefix: str, src: str, clean: bool) -> str:
    cust = "CustomerID" if clean else "regexp_replace(customer_id, '\\.0$', '')"
    inv, stock = ("InvoiceNo", "StockCode") if clean else ("invoice_no", "stock_code")
    qty, price = ("Quantity", "UnitPrice") if clean else ("quantity", "unit_price")
    desc, date = ("Description", "InvoiceDate") if clean else ("description", "invoice_date")
    cid = "CustomerID" if clean else "customer_id"
    extra = """,
      CAST(count_if(IsReturn) AS DOUBLE) AS isreturn_true_cnt,
      AVG(CAST(IsReturn AS INT)) * 100 AS isreturn_true_pct,
      CAST(count_if(TotalPrice < 0) AS DOUBLE) AS totalprice_negative_cnt,
      CAST(count_if(TotalPrice = 0) AS DOUBLE) AS totalprice_zero_cnt""" if clean else ""
    return f"""{prefix} AS (SELECT
      CAST(COUNT(*) AS DOUBLE) AS rows, {10 if clean else 8}.0 AS cols,
      MIN({date}) AS date_min, MAX({date}) AS date_max,
      CAST(COUNT(DISTINCT {cust}) AS DOUBLE) AS unique_customers,
      CAST(COUNT(DISTINCT {stock}) AS DOUBLE) AS unique_products,
      CAST(COUNT(DISTINCT {inv}) AS DOUBLE) AS unique_invoices,
      CAST(count_if(starts_with({inv}, 'C')) AS DOUBLE) AS credit_invoices_cnt,
      CAST(count_if({qty} < 0) AS DOUBLE) AS qty_negative_cnt,
      CAST(count_if({qty} = 0) AS DOUBLE) AS qty_zero_cnt,
      CAST(count_if({price} <= 0) AS DOUBLE) AS unitprice_le0_cnt,
      CAST(count_if({desc} IS NULL) AS DOUBLE) AS desc_missing_cnt,
      CAST(count_if({desc} IS NULL OR regexp_matches({desc}, {BLANK_RE})) AS DOUBLE) AS desc_blank_cnt,
      CAST(count_if({cid} IS NULL) AS DOUBLE) AS customerid_missing_cnt,
      CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE 100.0 * count_if({cid} IS NULL) / COUNT(*) END
        AS customerid_missing_pct{extra}
    FROM {src})"""


def _quality_sql() -> str:
    names = quality.METRICS
    raw_cols = set(names[:15])
    rows = []
    for i, m in enumerate(names, start=1):
        if m in quality.TIME_METRICS:
            rows.append(f"SELECT {i} AS ordinal, '{m}' AS metric, NULL::DOUBLE AS raw_value, "
                        f"NULL::DOUBLE AS clean_value, r.{m} AS raw_time, c.{m} AS clean_time, "
                        f"CAST(date_sub('microsecond', r.{m}, c.{m}) AS DOUBLE) / 1e6 AS delta FROM r, c")
        else:
            rv = f"r.{m}" if m in raw_cols else "NULL::DOUBLE"
            rows.append(f"SELECT {i} AS ordinal, '{m}' AS metric, {rv} AS raw_value, "
                        f"c.{m} AS clean_value, NULL::TIMESTAMP AS raw_time, "
                        f"NULL::TIMESTAMP AS clean_time, c.{m} - {rv} AS delta FROM r, c")
    return with_clean(", " + _metric_sql("r", "invoice_lines", False) + ", "
                      + _metric_sql("c", "clean", True) + "\n" + "\nUNION ALL\n".join(rows))


DATA_QUALITY_REPORT_SQL = _quality_sql()

MONTHLY_QUALITY_METRICS_SQL = f"""
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, COUNT(*) AS lines,
  count_if(starts_with(invoice_no, 'C')) AS credit_lines, count_if(quantity < 0) AS qty_negative,
  count_if(quantity = 0) AS qty_zero, count_if(unit_price <= 0) AS price_le0,
  count_if(unit_price IS NULL) AS price_missing, count_if(description IS NULL) AS desc_missing,
  count_if(description IS NULL OR regexp_matches(description, {BLANK_RE})) AS desc_blank,
  count_if(customer_id IS NULL) AS customer_missing,
  100.0 * count_if(customer_id IS NULL) / COUNT(*) AS customer_missing_pct
FROM invoice_lines GROUP BY 1"""

DISTINCT_ENTITIES_SQL = with_clean("""
SELECT 'raw' AS stage, COUNT(*) AS lines,
       COUNT(DISTINCT regexp_replace(customer_id, '\\.0$', '')) AS customers,
       COUNT(DISTINCT stock_code) AS products, COUNT(DISTINCT invoice_no) AS invoices
FROM invoice_lines
UNION ALL
SELECT 'clean', COUNT(*), COUNT(DISTINCT CustomerID), COUNT(DISTINCT StockCode),
       COUNT(DISTINCT InvoiceNo) FROM clean""")

PROFILE_DESCRIBE_SQL = """
WITH v AS (
  SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS x, 1 AS pos FROM invoice_lines
  UNION ALL SELECT 'unit_price', unit_price, 2 FROM invoice_lines
  UNION ALL SELECT 'invoice_date', epoch_us(invoice_date) / 1e6, 3 FROM invoice_lines
  UNION ALL SELECT 'loaded_at', epoch_us(loaded_at) / 1e6, 4 FROM invoice_lines)
SELECT column_name, COUNT(x) AS count, AVG(x) AS mean,
       CASE WHEN column_name IN ('invoice_date', 'loaded_at') THEN NULL ELSE stddev_samp(x) END AS std,
       MIN(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, MAX(x) AS max
FROM v GROUP BY column_name"""


def quality_report_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison as people read it: percentages shown as ``24.93%``."""
    lines = tables.invoice_lines(spark, data_dir)
    report = quality_report(raw_lines(lines), clean_lines(lines).select(*CLEAN_FIELD_NAMES))
    return quality.format_percent_metrics(report)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profiles of raw and clean lines in one table (stage first)."""
    lines = tables.invoice_lines(spark, data_dir)
    raw = profiling.profile_columns(raw_lines(lines)).withColumn("stage", F.lit("raw"))
    clean = profiling.profile_columns(clean_lines(lines).select(*CLEAN_FIELD_NAMES)) \
        .withColumn("stage", F.lit("clean"))
    both = raw.unionByName(clean)
    return both.select("stage", *[c for c in both.columns if c != "stage"])


PROFILE_COLUMNS_SQL = """
SELECT 1 AS position, 'line_id' AS column_name, 'bigint' AS data_type, COUNT(line_id) AS non_null, COUNT(*) - COUNT(line_id) AS nulls, COUNT(DISTINCT line_id) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 2 AS position, 'invoice_no' AS column_name, 'string' AS data_type, COUNT(invoice_no) AS non_null, COUNT(*) - COUNT(invoice_no) AS nulls, COUNT(DISTINCT invoice_no) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 3 AS position, 'stock_code' AS column_name, 'string' AS data_type, COUNT(stock_code) AS non_null, COUNT(*) - COUNT(stock_code) AS nulls, COUNT(DISTINCT stock_code) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 4 AS position, 'description' AS column_name, 'string' AS data_type, COUNT(description) AS non_null, COUNT(*) - COUNT(description) AS nulls, COUNT(DISTINCT description) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 5 AS position, 'quantity' AS column_name, 'bigint' AS data_type, COUNT(quantity) AS non_null, COUNT(*) - COUNT(quantity) AS nulls, COUNT(DISTINCT quantity) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 6 AS position, 'invoice_date' AS column_name, 'timestamp_ntz' AS data_type, COUNT(invoice_date) AS non_null, COUNT(*) - COUNT(invoice_date) AS nulls, COUNT(DISTINCT invoice_date) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 7 AS position, 'unit_price' AS column_name, 'double' AS data_type, COUNT(unit_price) AS non_null, COUNT(*) - COUNT(unit_price) AS nulls, COUNT(DISTINCT unit_price) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 8 AS position, 'customer_id' AS column_name, 'string' AS data_type, COUNT(customer_id) AS non_null, COUNT(*) - COUNT(customer_id) AS nulls, COUNT(DISTINCT customer_id) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 9 AS position, 'country' AS column_name, 'string' AS data_type, COUNT(country) AS non_null, COUNT(*) - COUNT(country) AS nulls, COUNT(DISTINCT country) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 10 AS position, 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type, COUNT(loaded_at) AS non_null, COUNT(*) - COUNT(loaded_at) AS nulls, COUNT(DISTINCT loaded_at) AS distinct_values FROM invoice_lines"""


DATASET_PROFILE_SQL = with_clean("\n" + """
SELECT 'raw' AS stage, 1 AS position, 'InvoiceNo' AS column_name, 'string' AS data_type, COUNT(invoice_no) AS non_null, COUNT(*) - COUNT(invoice_no) AS nulls, COUNT(DISTINCT invoice_no) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'raw' AS stage, 2 AS position, 'StockCode' AS column_name, 'string' AS data_type, COUNT(stock_code) AS non_null, COUNT(*) - COUNT(stock_code) AS nulls, COUNT(DISTINCT stock_code) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'raw' AS stage, 3 AS position, 'Description' AS column_name, 'string' AS data_type, COUNT(description) AS non_null, COUNT(*) - COUNT(description) AS nulls, COUNT(DISTINCT description) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'raw' AS stage, 4 AS position, 'Quantity' AS column_name, 'bigint' AS data_type, COUNT(quantity) AS non_null, COUNT(*) - COUNT(quantity) AS nulls, COUNT(DISTINCT quantity) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'raw' AS stage, 5 AS position, 'InvoiceDate' AS column_name, 'timestamp_ntz' AS data_type, COUNT(invoice_date) AS non_null, COUNT(*) - COUNT(invoice_date) AS nulls, COUNT(DISTINCT invoice_date) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'raw' AS stage, 6 AS position, 'UnitPrice' AS column_name, 'double' AS data_type, COUNT(unit_price) AS non_null, COUNT(*) - COUNT(unit_price) AS nulls, COUNT(DISTINCT unit_price) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'raw' AS stage, 7 AS position, 'CustomerID' AS column_name, 'string' AS data_type, COUNT(regexp_replace(customer_id, '\\.0$', '')) AS non_null, COUNT(*) - COUNT(regexp_replace(customer_id, '\\.0$', '')) AS nulls, COUNT(DISTINCT regexp_replace(customer_id, '\\.0$', '')) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'raw' AS stage, 8 AS position, 'Country' AS column_name, 'string' AS data_type, COUNT(country) AS non_null, COUNT(*) - COUNT(country) AS nulls, COUNT(DISTINCT country) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'clean', 1, 'InvoiceNo', 'string', COUNT(InvoiceNo), COUNT(*) - COUNT(InvoiceNo), COUNT(DISTINCT InvoiceNo) FROM clean
UNION ALL
SELECT 'clean', 2, 'StockCode', 'string', COUNT(StockCode), COUNT(*) - COUNT(StockCode), COUNT(DISTINCT StockCode) FROM clean
UNION ALL
SELECT 'clean', 3, 'Description', 'string', COUNT(Description), COUNT(*) - COUNT(Description), COUNT(DISTINCT Description) FROM clean
UNION ALL
SELECT 'clean', 4, 'Quantity', 'bigint', COUNT(Quantity), COUNT(*) - COUNT(Quantity), COUNT(DISTINCT Quantity) FROM clean
UNION ALL
SELECT 'clean', 5, 'InvoiceDate', 'timestamp_ntz', COUNT(InvoiceDate), COUNT(*) - COUNT(InvoiceDate), COUNT(DISTINCT InvoiceDate) FROM clean
UNION ALL
SELECT 'clean', 6, 'UnitPrice', 'double', COUNT(UnitPrice), COUNT(*) - COUNT(UnitPrice), COUNT(DISTINCT UnitPrice) FROM clean
UNION ALL
SELECT 'clean', 7, 'CustomerID', 'string', COUNT(CustomerID), COUNT(*) - COUNT(CustomerID), COUNT(DISTINCT CustomerID) FROM clean
UNION ALL
SELECT 'clean', 8, 'Country', 'string', COUNT(Country), COUNT(*) - COUNT(Country), COUNT(DISTINCT Country) FROM clean
UNION ALL
SELECT 'clean', 9, 'IsReturn', 'boolean', COUNT(IsReturn), COUNT(*) - COUNT(IsReturn), COUNT(DISTINCT IsReturn) FROM clean
UNION ALL
SELECT 'clean', 10, 'TotalPrice', 'double', COUNT(TotalPrice), COUNT(*) - COUNT(TotalPrice), COUNT(DISTINCT TotalPrice) FROM clean""")
