"""Order-level features: basket measures, calendar parts and customer history.

Lines are rolled up per (InvoiceNo, CustomerID, Country). History features
rank each customer's orders by (InvoiceDate nulls last, InvoiceNo, Country).

Skew: the ``ANONYMOUS`` customer and large wholesale customers own a big
share of all orders, and a window partitioned by customer alone would put
each of them in one task. History is therefore computed in two levels:
orders are windowed within (customer, hour-bucket) partitions, and a small
per-bucket summary (one row per customer and hour with orders) supplies the
counts and last date of all earlier buckets. Both levels are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_features, epoch_seconds, whole_days_between
from tillroll.functions.columns import safe_ratio
from tillroll import session

ORDER_KEYS = ["InvoiceNo", "CustomerID", "Country"]

# Columns of the order table, in order.
ORDER_COLUMNS = [
    "InvoiceNo", "CustomerID", "Country", "BasketSize", "UniqueProducts", "AvgPrice",
    "MaxPrice", "MinPrice", "TotalValue", "CheapItemShare", "InvoiceDate", "IsReturn",
    "Diversity", "Month", "Weekday", "Hour", "IsWeekend", "Quarter", "PastOrders",
    "PastReturns", "ReturnRate", "PrevDate", "Recency", "AbsBasketSize", "AbsTotalValue",
]

# Bucket number of undated orders; it sorts after every real hour.
_LAST_BUCKET = 2**62


def basket_rollup(clean: DataFrame, cheap_below: float = 1.0) -> DataFrame:
    """Per-order basket measures (lines with a null order key are dropped).

    Lines are first brought together by order, and an order's products are gathered in
    a set. ``count_distinct`` would keep a row per order and product in memory, which is
    nearly every line of an input file, and shuffle them twice.
    """
    keyed = clean.dropna(subset=ORDER_KEYS).repartition(*ORDER_KEYS)
    return keyed.groupBy(*ORDER_KEYS).agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("BasketSize"),
        F.size(F.collect_set("StockCode")).cast("bigint").alias("UniqueProducts"),
        F.avg("UnitPrice").alias("AvgPrice"),
        F.max("UnitPrice").alias("MaxPrice"),
        F.min("UnitPrice").alias("MinPrice"),
        F.coalesce(F.sum("TotalPrice"), F.lit(0.0)).alias("TotalValue"),
        (F.count_if(F.col("UnitPrice") < cheap_below) / F.count(F.lit(1))).alias("CheapItemShare"),
        F.max("InvoiceDate").alias("InvoiceDate"),
        F.bool_or("IsReturn").alias("IsReturn"),
    )


def customer_history(orders: DataFrame, customer: str = "CustomerID",
                     when: str = "InvoiceDate", flag: str = "IsReturn",
                     tie_break: tuple[str, ...] = ("InvoiceNo", "Country"),
                     base: DataFrame | None = None) -> DataFrame:
    """Add PastOrders, PastReturns, ReturnRate and PrevDate per customer.

    Exact for any skew: no window partition is larger than one customer's
    orders within one hour.

    ``base`` (columns: customer, ``_base_orders``, ``_base_returns``,
    ``_base_last``) describes each customer's orders that come before all
    of ``orders``; counts start from it and the first order's PrevDate is
    its ``_base_last``. Incremental refreshes use it to recompute only the
    tail of a customer's history.
    """
    # Hours since 1970 of the zone-less time: plain arithmetic, independent
    # of the session time zone.
    bucket = F.coalesce(F.floor(epoch_seconds(when) / F.lit(3600.0)), F.lit(_LAST_BUCKET))
    # One shuffle on (customer, bucket) feeds both the bucket summary and
    # the window, so Spark reuses the exchange.
    staged = orders.withColumn("_bucket", bucket).repartition(customer, "_bucket")

    summary = staged.groupBy(customer, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(flag)).alias("_r"),
        F.max(when).alias("_last"),
    )
    wb = Window.partitionBy(customer).orderBy("_bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        customer, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_orders_before"),
        F.coalesce(F.sum("_r").over(before), F.lit(0)).alias("_returns_before"),
        F.lag("_last").over(wb).alias("_prev_last"),
    )
    if base is not None:
        offsets = offsets.join(base, customer, "left").select(
            customer, "_bucket",
            (F.col("_orders_before") + F.coalesce("_base_orders", F.lit(0))).alias("_orders_before"),
            (F.col("_returns_before") + F.coalesce("_base_returns", F.lit(0))).alias("_returns_before"),
            F.coalesce("_prev_last", "_base_last").alias("_prev_last"),
        )

    w = Window.partitionBy(customer, "_bucket").orderBy(
        F.asc_nulls_last(when), *[F.asc(c) for c in tie_break])
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    local = staged.select(
        *orders.columns, "_bucket",
        (F.row_number().over(w) - 1).alias("_rn"),
        F.coalesce(F.sum(F.col(flag).cast("long")).over(earlier), F.lit(0)).alias("_ret"),
        F.lag(when).over(w).alias("_lag"),
    )
    joined = local.join(offsets, [customer, "_bucket"], "inner")
    return joined.select(
        *orders.columns,
        (F.col("_orders_before") + F.col("_rn")).cast("bigint").alias("PastOrders"),
        (F.col("_returns_before") + F.col("_ret")).cast("bigint").alias("PastReturns"),
        F.when(F.col("_rn") == 0, F.col("_prev_last")).otherwise(F.col("_lag")).alias("PrevDate"),
    ).withColumn("ReturnRate", safe_ratio("PastReturns", "PastOrders"))


def fill_with_median(df: DataFrame, column: str, median_of: str | None = None) -> DataFrame:
    """Replace nulls in ``column`` by the exact median of its non-null values.

    The median is one scalar, joined back as a one-row broadcast. The values
    here are whole days, so Spark's exact median keeps at most one buffer
    entry per distinct day count.
    """
    source = median_of or column
    med = df.agg(F.median(F.col(source).cast("double")).alias("_median"))
    return (df.crossJoin(F.broadcast(med))
              .withColumn(column, F.coalesce(F.col(column).cast("double"), F.col("_median")))
              .drop("_median"))


# Basket measures and calendar parts of an order, before any history.
ROLLUP_COLUMNS = [
    "InvoiceNo", "CustomerID", "Country", "BasketSize", "UniqueProducts", "AvgPrice",
    "MaxPrice", "MinPrice", "TotalValue", "CheapItemShare", "InvoiceDate", "IsReturn",
    "Month", "Weekday", "Hour", "IsWeekend", "Quarter",
]


def rolled_orders(clean: DataFrame, cheap_below: float = 1.0) -> DataFrame:
    """Basket measures and calendar parts per order (``ROLLUP_COLUMNS``)."""
    orders = basket_rollup(clean, cheap_below)
    return orders.withColumns(calendar_features("InvoiceDate")).select(*ROLLUP_COLUMNS)


def add_history(orders: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Rolled-up orders -> the order table before the Recency median fill."""
    hist = customer_history(orders, base=base)
    hist = hist.withColumns({
        "Recency": whole_days_between("PrevDate", "InvoiceDate").cast("double"),
        "AbsBasketSize": F.abs("BasketSize"),
        "AbsTotalValue": F.abs("TotalValue"),
    })
    hist = hist.withColumn("Diversity", safe_ratio("UniqueProducts", "AbsBasketSize"))
    return hist.select(*ORDER_COLUMNS)


def orders_with_history(clean: DataFrame, cheap_below: float = 1.0,
                        materialize: bool = True) -> DataFrame:
    """The order table before the Recency median fill (Recency may be null).

    History depends only on each customer's own orders, so this table can be
    rebuilt per customer group and still equal a full build.

    The history reads the order roll-up twice (bucket summary and window),
    and column pruning makes the two reads different plans, so Spark would
    aggregate the lines twice. With ``materialize`` the roll-up (about one
    row per twenty lines) is checkpointed once instead (one Spark job).
    """
    orders = rolled_orders(clean, cheap_below)
    if materialize:
        orders = session.materialize(orders)
    return add_history(orders)


def order_features(clean: DataFrame, cheap_below: float = 1.0,
                   materialize: bool = True) -> DataFrame:
    """Clean lines -> the 25-column order table (see ``ORDER_COLUMNS``).

    With ``materialize`` (the default) the order roll-up and then the orders
    with history are each written once to the session's checkpoint folder
    (two Spark jobs), because each is read by two branches (the history's
    summary and window; the Recency median and the final projection).
    Without it the plan stays lazy and those parts are computed twice.
    """
    hist = orders_with_history(clean, cheap_below, materialize)
    if materialize:
        hist = session.materialize(hist)
    return fill_with_median(hist, "Recency").select(*ORDER_COLUMNS)


def raw_recency(orders: DataFrame) -> DataFrame:
    """The unfilled gap in whole days, recomputed from PrevDate and InvoiceDate."""
    return orders.withColumn("RecencyRaw", whole_days_between("PrevDate", "InvoiceDate"))
