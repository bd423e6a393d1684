"""The approximate queries against their exact counterparts."""

import bisect

from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.columns import customer_key
from tillroll.plans import customers, quality
from tillroll.sources import tables


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = {r.month: r for r in quality.approx_distinct_entities(spark, folder).collect()}
    lines = tables.invoice_lines(spark, folder).where(F.col("invoice_date").isNotNull())
    exact = lines.groupBy(month_start("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(customer_key("customer_id")).alias("customers"),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct("invoice_no").alias("invoices")).collect()
    assert len(exact) == len(approx)
    for e in exact:
        a = approx[e.month]
        assert a.lines == e.lines
        for c in ("customers", "products", "invoices"):
            assert abs(a[c] - e[c]) <= 0.05 * e[c], (e.month, c)


def test_approx_quartiles_are_values_within_one_percent_of_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rfm = customers.customer_rfm(spark, folder).collect()
    got = {r.measure: r for r in customers.approx_rfm_quantiles(spark, folder).collect()}
    for m in ("Recency", "Frequency", "Monetary"):
        values = sorted(float(r[m]) for r in rfm if r[m] is not None)
        n = len(values)
        assert got[m]["count"] == n
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = got[m][col]
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            # Some rank of the returned value lies within 1% of n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (m, col)
