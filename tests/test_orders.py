from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import T, lines_df, same_rows
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.orders import ORDER_COLUMNS, customer_history, order_features
from tillroll.sources import tables

HAND_ROWS = [
    (1, "100", "A", "x", 2, T(2011, 9, 28, 22), 0.5, "1", "UK", T(2011, 1, 1)),
    (2, "100", "A", "x", 1, T(2011, 9, 28, 22), 1.0, "1", "UK", T(2011, 1, 1)),
    (3, "100", "B", "x", 5, T(2011, 9, 28, 23), 3.0, "1", "UK", T(2011, 1, 1)),
    (4, "C101", "B", "x", -2, T(2011, 9, 29, 1), 3.0, "1", "UK", T(2011, 1, 1)),
    (5, "102", "C", "x", 4, T(2011, 10, 1, 0), 2.0, "1", "UK", T(2011, 1, 1)),
    (6, "200", "A", "x", 3, T(2011, 9, 1, 10), 0.5, "2", "FR", T(2011, 1, 1)),
    (7, "200", "B", "x", -3, T(2011, 9, 1, 10), None, "2", "FR", T(2011, 1, 1)),
    (8, "201", "A", "x", 1, T(2011, 9, 1, 10), 1.0, "2", "FR", T(2011, 1, 1)),
    (9, "202", "A", "x", 1, T(2011, 9, 11, 10), 1.0, "2", "FR", T(2011, 1, 1)),
    (10, "300", "A", "x", 1, T(2011, 9, 2, 10), 1.0, None, "FR", T(2011, 1, 1)),
    (11, "400", "A", "x", 1, None, None, "3", "FR", T(2011, 1, 1)),
]


def _as_clean(df):
    """Clean-shaped lines without the cleaning rules (keeps null prices and customers)."""
    return df.select(
        "line_id", F.col("invoice_no").alias("InvoiceNo"), F.col("stock_code").alias("StockCode"),
        F.col("description").alias("Description"), F.col("quantity").alias("Quantity"),
        F.col("invoice_date").alias("InvoiceDate"), F.col("unit_price").alias("UnitPrice"),
        F.col("customer_id").alias("CustomerID"), F.col("country").alias("Country"),
        F.col("invoice_no").startswith("C").alias("IsReturn"),
        (F.col("quantity") * F.col("unit_price")).alias("TotalPrice"))


def test_hand_computed_orders(spark):
    got = order_features(_as_clean(lines_df(spark, HAND_ROWS)))
    assert got.columns == ORDER_COLUMNS
    rows = {r.InvoiceNo: r for r in got.collect()}
    assert "300" not in rows
    expected = {
        "100": (8, 17.0, 1.5, 1 / 3, 0.25, 2, 0, 0, None, 0.5),
        "C101": (-2, -6.0, 3.0, 0.0, 0.5, 3, 1, 0, 0.0, 0.0),
        "102": (4, 8.0, 2.0, 0.0, 0.25, 5, 2, 1, 0.5, 1.0),
        "200": (0, 1.5, 0.5, 0.5, None, 3, 0, 0, None, 0.5),
        "201": (1, 1.0, 1.0, 0.0, 1.0, 3, 1, 0, 0.0, 0.0),
        "202": (1, 1.0, 1.0, 0.0, 1.0, 6, 2, 0, 0.0, 10.0),
        "400": (1, 0.0, None, 0.0, 1.0, None, 0, 0, None, 0.5),
    }
    for inv, exp in expected.items():
        r = rows[inv]
        got_t = (r.BasketSize, r.TotalValue, r.AvgPrice, r.CheapItemShare, r.Diversity, r.Weekday,
                 r.PastOrders, r.PastReturns, r.ReturnRate, r.Recency)
        assert same_rows([got_t], [exp]), (inv, got_t)


def _naive_history(orders):
    w = Window.partitionBy("CustomerID").orderBy(
        F.asc_nulls_last("InvoiceDate"), "InvoiceNo", "Country")
    return orders.select(
        "InvoiceNo", "CustomerID", "Country",
        (F.row_number().over(w) - 1).alias("PastOrders"),
        F.coalesce(F.sum(F.col("IsReturn").cast("long")).over(
            w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("PastReturns"),
        F.lag("InvoiceDate").over(w).alias("PrevDate"))


def test_bucketed_history_equals_one_window(spark, odd_dir):
    clean = clean_lines(tables.invoice_lines(spark, odd_dir))
    orders = clean.groupBy("InvoiceNo", "CustomerID", "Country").agg(
        F.max("InvoiceDate").alias("InvoiceDate"), F.bool_or("IsReturn").alias("IsReturn"))
    got = customer_history(orders).select("InvoiceNo", "CustomerID", "Country", "PastOrders",
                                          "PastReturns", "PrevDate")
    assert same_rows(got.collect(), _naive_history(orders).collect())


def test_history_invariants(spark, small_dir):
    orders = order_features(clean_lines(tables.invoice_lines(spark, small_dir)))
    bad = orders.where((F.col("PastReturns") > F.col("PastOrders"))
                       | (F.col("Recency").isNull()) | (F.col("Recency") < 0))
    assert bad.count() == 0
    n_keys = orders.select("InvoiceNo", "CustomerID", "Country").distinct().count()
    assert n_keys == orders.count()
    # Results do not depend on how the input is partitioned.
    again = order_features(clean_lines(tables.invoice_lines(spark, small_dir)).repartition(7))
    assert same_rows(orders.collect(), again.collect())
