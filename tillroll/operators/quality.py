"""Data-quality metrics of a line table and the raw-versus-clean comparison.

Metrics are chosen from the columns present, computed in one aggregation
(one scan) per table, and returned as long rows so that two tables can be
lined up by metric name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, seconds_between
from tillroll.functions.columns import customer_key, is_blank, percent

# The report's metrics in order.
METRICS = [
    "rows", "cols", "date_min", "date_max", "unique_customers", "unique_products",
    "unique_invoices", "credit_invoices_cnt", "qty_negative_cnt", "qty_zero_cnt",
    "unitprice_le0_cnt", "desc_missing_cnt", "desc_blank_cnt", "customerid_missing_cnt",
    "customerid_missing_pct", "isreturn_true_cnt", "isreturn_true_pct",
    "totalprice_negative_cnt", "totalprice_zero_cnt",
]
TIME_METRICS = {"date_min", "date_max"}

REPORT_COLUMNS = ["ordinal", "metric", "raw_value", "clean_value", "raw_time", "clean_time",
                  "delta"]


def _metric_exprs(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    have = set(columns)
    n = F.count(F.lit(1))
    out: dict[str, Column] = {"rows": n, "cols": F.lit(len(columns))}
    if "InvoiceDate" in have:
        out["date_min"] = F.min("InvoiceDate")
        out["date_max"] = F.max("InvoiceDate")
    # The three distinct counts stay (as null) when their column is absent.
    for metric, c in (("unique_customers", "CustomerID"), ("unique_products", "StockCode"),
                      ("unique_invoices", "InvoiceNo")):
        out[metric] = F.count_distinct(c) if c in have else F.lit(None).cast("bigint")
    if "InvoiceNo" in have:
        out["credit_invoices_cnt"] = F.count_if(F.col("InvoiceNo").startswith("C"))
    if "Quantity" in have:
        out["qty_negative_cnt"] = F.count_if(F.col("Quantity") < 0)
        out["qty_zero_cnt"] = F.count_if(F.col("Quantity") == 0)
    if "UnitPrice" in have:
        out["unitprice_le0_cnt"] = F.count_if(F.col("UnitPrice") <= 0)
    if "Description" in have:
        out["desc_missing_cnt"] = F.count_if(F.col("Description").isNull())
        out["desc_blank_cnt"] = F.count_if(is_blank("Description"))
    if "CustomerID" in have:
        miss = F.count_if(F.col("CustomerID").isNull())
        out["customerid_missing_cnt"] = miss
        out["customerid_missing_pct"] = F.coalesce(percent(miss, n), F.lit(0.0))
    if "IsReturn" in have:
        out["isreturn_true_cnt"] = F.count_if(F.col("IsReturn"))
        out["isreturn_true_pct"] = F.avg(F.col("IsReturn").cast("int")) * F.lit(100.0)
    if "TotalPrice" in have:
        out["totalprice_negative_cnt"] = F.count_if(F.col("TotalPrice") < 0)
        out["totalprice_zero_cnt"] = F.count_if(F.col("TotalPrice") == 0)
    return out


def quality_metrics(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Long metric rows ``(ordinal, metric, value double, time timestamp_ntz)``.

    ``columns`` names the data columns to measure (default: all of ``df``);
    metrics whose column is absent are left out, except the three distinct
    counts, which stay as null.
    """
    columns = list(columns or df.columns)
    exprs = _metric_exprs(df, columns)
    names = [m for m in METRICS if m in exprs]
    wide = df.agg(*[exprs[m].alias(m) for m in names])
    rows = []
    for m in names:
        is_time = m in TIME_METRICS
        rows.append(F.struct(
            F.lit(METRICS.index(m) + 1).alias("ordinal"),
            F.lit(m).alias("metric"),
            (F.lit(None).cast("double") if is_time else F.col(m).cast("double")).alias("value"),
            (F.col(m) if is_time else F.lit(None).cast("timestamp_ntz")).alias("time"),
        ))
    return wide.select(F.inline(F.array(*rows)))


def compare_quality(raw_metrics: DataFrame, clean_metrics: DataFrame) -> DataFrame:
    """Line two metric lists up by metric: raw, clean and ``delta = clean - raw``.

    A metric missing on one side keeps null there and a null delta; for the
    time metrics the delta is in seconds.
    """
    tagged = (raw_metrics.withColumn("_side", F.lit("raw"))
              .unionByName(clean_metrics.withColumn("_side", F.lit("clean"))))
    side = F.col("_side")
    wide = tagged.groupBy("ordinal", "metric").agg(
        F.max(F.when(side == "raw", F.col("value"))).alias("raw_value"),
        F.max(F.when(side == "clean", F.col("value"))).alias("clean_value"),
        F.max(F.when(side == "raw", F.col("time"))).alias("raw_time"),
        F.max(F.when(side == "clean", F.col("time"))).alias("clean_time"),
    )
    delta = F.when(F.col("metric").isin(*TIME_METRICS),
                   seconds_between("raw_time", "clean_time")) \
             .otherwise(F.col("clean_value") - F.col("raw_value"))
    return wide.select(F.col("ordinal").cast("int"), "metric", "raw_value", "clean_value",
                       "raw_time", "clean_time", delta.alias("delta"))


def format_percent_metrics(report: DataFrame) -> DataFrame:
    """Display copy: the two ``_pct`` metrics as text like ``24.93%``.

    ``raw`` and ``clean`` become strings; ``delta`` stays numeric. Null
    values stay null rather than printing as a percentage.
    """
    def shown(value: str, time: str) -> Column:
        pct = F.col("metric").endswith("_pct")
        return (F.when(pct & F.col(value).isNotNull(), F.format_string("%.2f%%", F.col(value)))
                 .when(F.col(time).isNotNull(), F.date_format(F.col(time), "yyyy-MM-dd HH:mm:ss"))
                 .otherwise(F.col(value).cast("string")))
    return report.select("ordinal", "metric", shown("raw_value", "raw_time").alias("raw"),
                         shown("clean_value", "clean_time").alias("clean"), "delta")


def monthly_quality(lines: DataFrame) -> DataFrame:
    """Raw quality counts per month of invoice time (null month for undated)."""
    n = F.count(F.lit(1))
    miss = F.count_if(F.col("customer_id").isNull())
    return lines.groupBy(month_start("invoice_date").alias("month")).agg(
        n.alias("lines"),
        F.count_if(F.col("invoice_no").startswith("C")).alias("credit_lines"),
        F.count_if(F.col("quantity") < 0).alias("qty_negative"),
        F.count_if(F.col("quantity") == 0).alias("qty_zero"),
        F.count_if(F.col("unit_price") <= 0).alias("price_le0"),
        F.count_if(F.col("unit_price").isNull()).alias("price_missing"),
        F.count_if(F.col("description").isNull()).alias("desc_missing"),
        F.count_if(is_blank("description")).alias("desc_blank"),
        miss.alias("customer_missing"),
        percent(miss, n).alias("customer_missing_pct"),
    )


def distinct_entity_counts(lines: DataFrame, customer: str, product: str, invoice: str,
                           stage: str) -> DataFrame:
    """Exact distinct customers, products and invoices plus the line count."""
    return lines.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(customer).alias("customers"),
        F.count_distinct(product).alias("products"),
        F.count_distinct(invoice).alias("invoices"),
    )


def approx_monthly_entities(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact line count and HyperLogLog++ distinct estimates.

    ``rsd`` is the relative standard deviation of each estimate; the
    sketches merge map-side, so no month is gathered in one task.
    """
    dated = lines.where(F.col("invoice_date").isNotNull())
    return dated.groupBy(month_start("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(customer_key("customer_id"), rsd).alias("customers"),
        F.approx_count_distinct("stock_code", rsd).alias("products"),
        F.approx_count_distinct("invoice_no", rsd).alias("invoices"),
    )
