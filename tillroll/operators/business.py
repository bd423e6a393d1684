"""Sales, return and customer reports over clean lines and orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, week_start, weekday, whole_days_between
from tillroll.functions.columns import ANONYMOUS, percent, safe_ratio
from tillroll.operators.quantiles import exact_percentiles
from tillroll.session import materialize

RFM_MEASURES = ["Recency", "Frequency", "Monetary"]
SEGMENTS = ["Low", "Medium", "High"]


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("InvoiceDate").isNotNull())


def credit_invoice_share(clean: DataFrame) -> DataFrame:
    """Distinct invoices, distinct credit notes and their percentage."""
    inv = F.col("InvoiceNo")
    counts = clean.agg(
        F.count_distinct(inv).alias("invoices"),
        F.count_distinct(F.when(inv.startswith("C"), inv)).alias("credit_invoices"),
    )
    return counts.withColumn("pct", percent("credit_invoices", "invoices"))


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Net, gross and returned value per calendar month."""
    ret = F.col("IsReturn")
    return _dated(clean).groupBy(month_start("InvoiceDate").alias("month")).agg(
        F.sum("TotalPrice").alias("sales"),
        F.coalesce(F.sum(F.when(~ret, F.col("TotalPrice"))), F.lit(0.0)).alias("gross_sales"),
        F.coalesce(F.sum(F.when(ret, F.col("TotalPrice"))), F.lit(0.0)).alias("returned_value"),
    )


def weekly_sales(clean: DataFrame) -> DataFrame:
    """Net sales, invoices and lines per week starting Monday."""
    return _dated(clean).groupBy(week_start("InvoiceDate").alias("week_start")).agg(
        F.sum("TotalPrice").alias("sales"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
    )


def _return_rate(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("IsReturn").alias("return_lines"),
    ).withColumn("pct", percent("return_lines", "lines"))


def monthly_return_rate(clean: DataFrame) -> DataFrame:
    """Percentage of lines that are returns, per month."""
    return _return_rate(_dated(clean).groupBy(month_start("InvoiceDate").alias("month")))


def country_return_rate(clean: DataFrame, min_lines: int = 1) -> DataFrame:
    """Line return percentage per country, ranked from the highest.

    The ranking runs over one row per country, a small table.
    """
    rates = _return_rate(clean.groupBy("Country")).where(F.col("lines") >= min_lines)
    w = Window.orderBy(F.desc("pct"), F.asc("Country"))
    return rates.withColumn("rank", F.row_number().over(w).cast("int"))


def _top_k(grouped: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    top = grouped.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def top_sold_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """Descriptions with the most units on sale lines."""
    units = (clean.where(~F.col("IsReturn")).groupBy("Description")
             .agg(F.sum("Quantity").alias("units")))
    return _top_k(units, [F.desc("units"), F.asc("Description")], k, ["Description", "units"])


def top_returned_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """Descriptions with the most returned units (most negative sums)."""
    units = (clean.where(F.col("IsReturn")).groupBy("Description")
             .agg(F.sum("Quantity").alias("units")))
    return _top_k(units, [F.asc("units"), F.asc("Description")], k, ["Description", "units"])


def bestseller_return_overlap(clean: DataFrame, k: int = 10) -> DataFrame:
    """Descriptions on both top-k lists; both sides hold at most k rows."""
    sold = top_sold_products(clean, k).select(
        "Description", F.col("units").alias("sold_units"), F.col("rank").alias("sold_rank"))
    ret = top_returned_products(clean, k).select(
        "Description", F.col("units").alias("returned_units"),
        F.col("rank").alias("returned_rank"))
    return sold.join(F.broadcast(ret), "Description", "inner").select(
        "Description", "sold_units", "sold_rank", "returned_units", "returned_rank")


def customer_rfm(clean: DataFrame, as_of: str | None = None) -> DataFrame:
    """Recency (whole days to ``as_of``), Frequency (distinct invoices) and
    Monetary (net spend) per customer, ANONYMOUS included.

    ``as_of`` defaults to the latest invoice time of all lines, a one-row
    aggregate joined back as a broadcast.
    """
    per = clean.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("_last"),
        F.count_distinct("InvoiceNo").alias("Frequency"),
        F.sum("TotalPrice").alias("Monetary"),
    )
    if as_of is None:
        ref = clean.agg(F.max("InvoiceDate").alias("_as_of"))
        per = per.crossJoin(F.broadcast(ref))
    else:
        per = per.withColumn("_as_of", F.lit(as_of).cast("timestamp_ntz"))
    return per.select(
        "CustomerID",
        whole_days_between("_last", "_as_of").cast("bigint").alias("Recency"),
        "Frequency", "Monetary")


def rfm_long(rfm: DataFrame) -> DataFrame:
    """``(measure, value)`` rows of the three RFM measures."""
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
             for m in RFM_MEASURES]
    return rfm.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")


def rfm_distribution(rfm: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of each RFM measure."""
    from tillroll.operators.profiling import describe_long
    return describe_long(rfm_long(rfm), "measure", "value", order=RFM_MEASURES)


def approx_rfm_quantiles(rfm: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (actual values, rank error within 1/accuracy)."""
    return rfm_long(rfm).where(F.col("value").isNotNull()).groupBy("measure").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select("measure", "count", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
             F.col("_q")[2].alias("p75"))


def monetary_segments(rfm: DataFrame, rfm_is_stored: bool = True) -> DataFrame:
    """Low / Medium / High by the exact 1/3 and 2/3 quantiles of Monetary.

    Edges are right-closed, so equal spends always share a segment. Pass
    ``rfm_is_stored=False`` for a lazy RFM plan, so the quantile passes do
    not each aggregate all lines again.
    """
    edges = exact_percentiles(rfm, "Monetary", {"e1": 1 / 3, "e2": 2 / 3},
                              store_input=not rfm_is_stored).drop("n")
    m = F.col("Monetary")
    seg = (F.when(m <= F.col("e1"), "Low").when(m <= F.col("e2"), "Medium")
            .otherwise("High"))
    return rfm.crossJoin(F.broadcast(edges)).select("CustomerID", "Monetary", seg.alias("Segment"))


def segment_counts(segments: DataFrame) -> DataFrame:
    return segments.groupBy("Segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_summary(segments: DataFrame, rfm: DataFrame) -> DataFrame:
    """Customers, spend range, mean frequency and the anonymous flag per segment."""
    joined = segments.select("CustomerID", "Segment").join(rfm, "CustomerID", "inner")
    return joined.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("Monetary").alias("min_monetary"),
        F.max("Monetary").alias("max_monetary"),
        F.sum("Monetary").alias("total_monetary"),
        F.avg("Frequency").alias("mean_frequency"),
        F.max((F.col("CustomerID") == ANONYMOUS).cast("int")).alias("anonymous"),
    )


def top_customers(rfm: DataFrame, k: int = 10) -> DataFrame:
    """Named customers with the highest net spend."""
    named = rfm.where(F.col("CustomerID") != ANONYMOUS)
    return _top_k(named, [F.desc("Monetary"), F.asc("CustomerID")], k,
                  ["CustomerID", "Monetary", "Frequency", "Recency"])


def product_return_rate(clean: DataFrame) -> DataFrame:
    """Units sold and returned and the return share per stock code."""
    ret = F.col("IsReturn")
    agg = clean.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(~ret, F.col("Quantity"))), F.lit(0)).alias("sold_units"),
        F.coalesce(-F.sum(F.when(ret, F.col("Quantity"))), F.lit(0)).alias("returned_units"),
    )
    share = F.when(F.col("sold_units") > 0, safe_ratio("returned_units", "sold_units"))
    return agg.withColumn("return_share", share)


def customer_return_profile(orders: DataFrame) -> DataFrame:
    """Orders, return orders, net value and active period per named customer."""
    named = orders.where(F.col("CustomerID") != ANONYMOUS)
    return named.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("IsReturn").alias("return_orders"),
        safe_ratio(F.count_if("IsReturn"), F.count(F.lit(1))).alias("return_rate"),
        F.sum("TotalValue").alias("net_value"),
        F.min("InvoiceDate").alias("first_order"),
        F.max("InvoiceDate").alias("last_order"),
        F.count_distinct("Country").alias("countries"),
    )


def country_monthly_sales(clean: DataFrame) -> DataFrame:
    """Net sales, invoices, customers and return lines per country and month."""
    return _dated(clean).groupBy("Country", month_start("InvoiceDate").alias("month")).agg(
        F.sum("TotalPrice").alias("sales"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count_if("IsReturn").alias("return_lines"),
    )


def sales_by_weekday_hour(orders: DataFrame) -> DataFrame:
    """Orders, return orders and sales by weekday (Monday 0) and hour."""
    dated = orders.where(F.col("InvoiceDate").isNotNull())
    return dated.groupBy(weekday("InvoiceDate").alias("Weekday"),
                         F.hour("InvoiceDate").alias("Hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("IsReturn").alias("return_orders"),
        F.sum("TotalValue").alias("sales"),
    )


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Whole-day gaps between consecutive orders of each named customer."""
    gap = whole_days_between("PrevDate", "InvoiceDate")
    rows = orders.where((F.col("CustomerID") != ANONYMOUS) & F.col("PrevDate").isNotNull()
                        ).withColumn("_gap", gap)
    return rows.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("_gap").alias("mean_gap_days"),
        F.min("_gap").cast("bigint").alias("min_gap_days"),
        F.max("_gap").cast("bigint").alias("max_gap_days"),
        F.count_if(F.col("_gap") == 0).alias("same_day_gaps"),
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many customers buy, and for how much.

    Reads dated sale lines of named customers. Every cohort has a row for each month
    up to the latest month of any sale, with zeros where nobody bought.
    """
    number = F.year("month") * 12 + F.month("month")
    months = (clean.where(~F.col("IsReturn") & F.col("InvoiceDate").isNotNull() & (F.col("CustomerID") != ANONYMOUS))
              .groupBy("CustomerID", month_start("InvoiceDate").alias("month"))
              .agg(F.sum("TotalPrice").alias("sales"))
              # At most one row per customer and month.
              .withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID"))))
    bought = materialize(months.withColumn(
        "months_since", number - (F.year("cohort") * 12 + F.month("cohort")))
        .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"), F.sum("sales").alias("sales"),
                                               F.max("month").alias("month")))
    last = bought.agg(F.max(number).alias("last"))
    grid = (bought.where("months_since = 0").select("cohort", F.col("active").alias("customers"))
            .crossJoin(F.broadcast(last))
            .select("cohort", "customers", F.explode(F.sequence(
                F.lit(0), F.col("last") - F.year("cohort") * 12 - F.month("cohort"))).alias("months_since")))
    active = F.coalesce("active", F.lit(0))
    return grid.join(bought, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "customers", active.alias("active"),
        (active / F.col("customers")).alias("retention"), F.coalesce("sales", F.lit(0.0)).alias("sales"))
