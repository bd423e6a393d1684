"""Linking returns to sales of the same customer and product.

Both operators are as-of matches along time within (customer, product).
A plain interval join would pair every sale with every return of a pair,
and a window over (customer, product) alone would put a wholesale
customer's best seller in one task. Instead time is cut into buckets: a
window inside (customer, product, bucket) finds the match within the bucket
and a per-bucket summary (one row per pair and bucket) supplies the match
from neighbouring buckets. Results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import days_between, epoch_seconds, month_start
from tillroll.functions.columns import ANONYMOUS
from tillroll.operators.orders import ORDER_KEYS
from tillroll import session
from tillroll.operators.quantiles import exact_percentiles

PAIR = ["CustomerID", "StockCode"]
_ORDER_STRUCT = "struct<InvoiceNo:string,CustomerID:string,Country:string>"


def _bucket(ts: str, days: float) -> F.Column:
    return F.floor(epoch_seconds(ts) / F.lit(days * 86400.0))


def sale_orders(clean: DataFrame) -> DataFrame:
    """Order keys with the order time (latest line time) and return flag."""
    return clean.dropna(subset=ORDER_KEYS).groupBy(*ORDER_KEYS).agg(
        F.max("InvoiceDate").alias("InvoiceDate"), F.bool_or("IsReturn").alias("IsReturn"))


def return_within_horizon(clean: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Label each dated sale order of a named customer by whether a return
    line of the same customer and one of its products follows within
    ``horizon_days`` (after the order time, at most the horizon later).

    ``censored`` marks orders whose horizon passes the latest invoice time of
    all lines, where the label is not yet known. Stores the sale orders once
    (one Spark job).
    """
    # Read twice (products and the final join): stored once instead of
    # aggregating all lines twice.
    orders = session.materialize(sale_orders(clean).where(
        ~F.col("IsReturn") & (F.col("CustomerID") != ANONYMOUS) & F.col("InvoiceDate").isNotNull()))
    products = (clean.where(~F.col("IsReturn") & (F.col("CustomerID") != ANONYMOUS))
                .select(*ORDER_KEYS, "StockCode").distinct())
    sales = products.join(orders.select(*ORDER_KEYS, "InvoiceDate"), ORDER_KEYS, "inner")
    returns = (clean.where(F.col("IsReturn") & (F.col("CustomerID") != ANONYMOUS)
                           & F.col("InvoiceDate").isNotNull())
               .select(*PAIR, "InvoiceDate"))

    # Events per pair, latest first: at the same instant sales sort before
    # returns, so the rows before a sale hold only strictly later returns. The
    # frame grows from row to row, so a pair with many events takes linear time.
    ev = (sales.select(*PAIR, "InvoiceDate", F.lit(1).alias("_kind"),
                       F.struct(*ORDER_KEYS).alias("_order"))
          .unionByName(returns.select(*PAIR, "InvoiceDate", F.lit(0).alias("_kind"),
                                      F.lit(None).cast(_ORDER_STRUCT).alias("_order")))
          .withColumn("_b", _bucket("InvoiceDate", horizon_days)))
    ret_time = F.when(F.col("_kind") == 0, F.col("InvoiceDate"))
    w = (Window.partitionBy(*PAIR, "_b").orderBy(F.desc("InvoiceDate"), F.desc("_kind"))
         .rowsBetween(Window.unboundedPreceding, -1))
    nxt_in_bucket = F.min(ret_time).over(w)
    first_ret = (returns.withColumn("_b", _bucket("InvoiceDate", horizon_days) - 1)
                 .groupBy(*PAIR, "_b").agg(F.min("InvoiceDate").alias("_next_bucket_ret")))
    flagged = (ev.withColumn("_nxt", nxt_in_bucket).where(F.col("_kind") == 1)
               .join(first_ret, [*PAIR, "_b"], "left"))
    nxt = F.coalesce(F.col("_nxt"), F.col("_next_bucket_ret"))
    hit = F.coalesce(nxt <= F.col("InvoiceDate") + F.expr(f"INTERVAL {int(horizon_days)} DAYS"),
                     F.lit(False))
    per_order = flagged.groupBy(*[F.col(f"_order.{k}").alias(k) for k in ORDER_KEYS]).agg(
        F.max(hit.cast("int")).alias("returned"))

    end = clean.agg(F.max("InvoiceDate").alias("_end"))
    out = orders.join(per_order, ORDER_KEYS, "left").crossJoin(F.broadcast(end))
    censored = F.coalesce(
        F.col("InvoiceDate") + F.expr(f"INTERVAL {int(horizon_days)} DAYS") > F.col("_end"),
        F.lit(False))
    return out.select(*ORDER_KEYS, "InvoiceDate",
                      F.coalesce("returned", F.lit(0)).cast("int").alias("returned"),
                      censored.alias("censored"))


def linked_return_gaps(clean: DataFrame, bucket_days: int = 30, within_days: float = 30.0
                       ) -> DataFrame:
    """Link each dated return line of a named customer to the latest sale
    line of the same customer and product at or before it (ties: smallest
    InvoiceNo) and measure the gap in days."""
    named = clean.where((F.col("CustomerID") != ANONYMOUS) & F.col("InvoiceDate").isNotNull())
    sale_struct = F.struct(F.col("InvoiceDate").alias("t"), F.col("InvoiceNo").alias("inv"))
    ev = named.select(
        *PAIR, "InvoiceDate", "InvoiceNo", "line_id", "IsReturn",
        F.when(~F.col("IsReturn"), sale_struct).alias("_sale"),
    ).withColumn("_b", _bucket("InvoiceDate", bucket_days))
    # Sales sort before returns at the same instant (a same-time sale
    # matches); equal-time sales sort by descending InvoiceNo so the last
    # one seen is the smallest.
    w = (Window.partitionBy(*PAIR, "_b")
         .orderBy("InvoiceDate", F.col("IsReturn").cast("int"), F.desc("InvoiceNo"))
         .rowsBetween(Window.unboundedPreceding, 0))
    local = ev.withColumn("_in_bucket", F.last("_sale", ignorenulls=True).over(w))

    # Latest sale of each bucket (ties: smallest InvoiceNo), carried forward
    # over the pair's buckets: one row per pair and bucket with any line, so
    # a return whose bucket has no sale still sees earlier buckets.
    newest_first = F.struct(F.negative(epoch_seconds("InvoiceDate")), F.col("InvoiceNo"))
    is_sale = ~F.col("IsReturn")
    best_at_max = ev.groupBy(*PAIR, "_b").agg(
        F.min_by(F.when(is_sale, sale_struct), F.when(is_sale, newest_first)).alias("_best"))
    wb = (Window.partitionBy(*PAIR).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    carried = best_at_max.select(
        *PAIR, "_b",
        F.last("_best", ignorenulls=True).over(wb).alias("_before"))
    returns = local.where(F.col("IsReturn")).join(carried, [*PAIR, "_b"], "left")
    sale = F.coalesce(F.col("_in_bucket"), F.col("_before"))
    gap = days_between(sale["t"], F.col("InvoiceDate"))
    return returns.select(
        "line_id", "InvoiceNo", "CustomerID", "StockCode",
        sale["inv"].alias("sale_invoice"), gap.alias("gap_days"),
        F.coalesce(gap <= F.lit(within_days), F.lit(False)).alias("within_30d"))


def return_window_compliance(gaps: DataFrame, clean: DataFrame) -> DataFrame:
    """Per month of the return line: returns, matched, within 30 days, the
    within share and the exact median gap."""
    months = clean.select("line_id", month_start("InvoiceDate").alias("month"))
    rows = gaps.join(months, "line_id", "inner")
    counts = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.count(F.col("sale_invoice")).alias("matched"),
        F.count_if("within_30d").alias("within_30d"))
    med = exact_percentiles(rows, "gap_days", {"median_gap_days": 0.5}, by=["month"]).drop("n")
    return counts.join(med, "month", "left").select(
        "month", "return_lines", "matched", "within_30d",
        F.try_divide(F.col("within_30d").cast("double"), F.col("matched")).alias("within_share"),
        "median_gap_days")
