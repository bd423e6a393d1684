import os

from pyspark.sql import functions as F

from tests.helpers import T, lines_df, same_rows
from tillroll.operators.cleaning import clean_lines
from tillroll.streaming import jobs

# Made-up landed lines; line 4 lands a week after its invoice day.
WAVE1 = [
    (1, "100", "A", "MUG", 2, T(2011, 1, 3, 10), 1.5, "7.0", "UK", T(2011, 1, 3, 12)),
    (2, "100", "B", None, 1, T(2011, 1, 3, 10), 2.0, "7.0", "UK", T(2011, 1, 3, 12)),
    (3, "C101", "A", "MUG", -1, T(2011, 1, 4, 9), 1.5, "7", "UK", T(2011, 1, 4, 10)),
    (9, "102", "A", "MUG", 1, T(2011, 1, 4, 9), 0.0, None, "UK", T(2011, 1, 4, 10)),
]
WAVE2 = [
    (4, "103", "A", "MUG", 4, T(2011, 1, 3, 11), 1.0, None, "FR", T(2011, 1, 10, 8)),
    (5, "100", "C", "JUG", 1, T(2011, 1, 3, 10), 3.0, "7.0", "UK", T(2011, 1, 10, 8)),
]


def _land(spark, landing, rows, name):
    lines_df(spark, rows).write.mode("overwrite").parquet(os.path.join(landing, name))


def _run_twice(spark, scratch, start):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for name, rows in (("w1", WAVE1), ("w2", WAVE2)):
        _land(spark, landing, rows, name)
        q = start(spark, landing + "/*", out)
        q.awaitTermination()
        assert q.exception() is None
    # A third run with nothing new changes nothing.
    q = start(spark, landing + "/*", out)
    q.awaitTermination()
    return out


def test_stream_clean_lines_restart(spark, scratch):
    out = _run_twice(spark, scratch, jobs.start_clean_lines)
    got = jobs.clean_lines_table(spark, out)
    expected = clean_lines(lines_df(spark, WAVE1 + WAVE2))
    assert same_rows(got.collect(), expected.collect())
    assert got.count() == got.select("line_id").distinct().count() == 5


def test_stream_daily_sales_late_lines(spark, scratch):
    out = _run_twice(spark, scratch, jobs.start_daily_sales)
    got = {str(r.day): (r.sales, r.lines, r.invoices, r.return_lines)
           for r in jobs.daily_sales_table(spark, out).collect()}
    assert got == {"2011-01-03": (3.0 + 2.0 + 4.0 + 3.0, 4, 2, 0),
                   "2011-01-04": (-1.5, 1, 1, 1)}


def test_stream_order_totals_and_customers(spark, scratch):
    out = _run_twice(spark, os.path.join(scratch, "o"), jobs.start_order_totals)
    orders = {r.InvoiceNo: r for r in jobs.order_totals_table(spark, out).collect()}
    assert orders["100"].lines == 3 and orders["100"].BasketSize == 4
    assert str(orders["100"].last_loaded_at) == "2011-01-10 08:00:00"
    out = _run_twice(spark, os.path.join(scratch, "c"), jobs.start_customer_state)
    cust = {r.CustomerID: r for r in jobs.customer_state_table(spark, out).collect()}
    assert (cust["7"].orders, cust["7"].return_orders) == (2, 1)
    assert cust["ANONYMOUS"].orders == 1 and cust["ANONYMOUS"].net_value == 4.0


def test_stream_feed_redelivery(spark, scratch):
    schema = ("feed_file string, row_num bigint, invoice_no string, stock_code string, "
              "description string, quantity string, invoice_date string, unit_price string, "
              "customer_id string, country string")
    # Made-up delivered rows; the second delivery repeats file f1.
    first = [("f1", 1, "9", "A", "X", "1", "1/2/2011 9:00", "1.0", "", "UK"),
             ("f1", 2, "9", "A", "X", "bad", "", "", "", "UK")]
    second = first + [("f2", 1, "10", "B", "Y", "2", "", "2", "5.0", "FR")]
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for name, rows in (("d1", first), ("d2", second)):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(landing, name))
        q = jobs.start_feed_ingest(spark, landing + "/*", out)
        q.awaitTermination()
        assert q.exception() is None
    store = jobs.feed_store(spark, out)
    assert sorted((r.feed_file, r.row_num) for r in store.lines().collect()) == [("f1", 1), ("f2", 1)]
    assert [(r.feed_file, r.row_num, r.bad_fields) for r in store.quarantine().collect()] == [
        ("f1", 2, "quantity")]
    assert store.lines().where(F.col("customer_id") == "5").count() == 1


def test_changelog_compaction_keeps_current_rows(spark, scratch):
    from tillroll.streaming.changelog import Changelog
    log = Changelog(os.path.join(scratch, "log"), ["k"], partition_by=["p"])
    schema = "k string, p int, v double"
    log.append(spark.createDataFrame([("a", 1, 1.0), ("b", 1, 2.0)], schema), 0)
    log.append(spark.createDataFrame([("a", 1, 3.0)], schema), 1)
    before = sorted(tuple(r) for r in log.current(spark).select("k", "p", "v").collect())
    assert log.compact(spark) == 1
    assert sorted(tuple(r) for r in log.current(spark).select("k", "p", "v").collect()) == before
    log.append(spark.createDataFrame([("b", 1, 5.0), ("c", 2, 6.0)], schema), 2)
    log.append(spark.createDataFrame([("b", 1, 5.0), ("c", 2, 6.0)], schema), 2)  # replayed
    got = sorted(tuple(r) for r in log.current(spark).select("k", "p", "v").collect())
    assert got == [("a", 1, 3.0), ("b", 1, 5.0), ("c", 2, 6.0)]
    assert sorted(tuple(r) for r in log.current(spark, F.col("p") == 2).select("k", "p", "v").collect()) == [
        ("c", 2, 6.0)]
    assert log.compact(spark) == 2 and log.compact(spark) == 2
    assert sorted(tuple(r) for r in log.current(spark).select("k", "p", "v").collect()) == got


def test_partial_sums_merge_and_count_a_replayed_batch_once(spark, scratch):
    from tillroll.streaming.changelog import PartialSums
    log = PartialSums(os.path.join(scratch, "log"), ["k"], measures={"n": "sum", "last": "max", "r": "bool_or"})
    schema = "k string, n bigint, last int, r boolean"
    log.append(spark.createDataFrame([("a", 1, 5, False), ("b", 2, 1, False)], schema), 0)
    for _ in range(2):
        log.append(spark.createDataFrame([("a", 10, 3, True), (None, 1, 1, False)], schema), 1)
    expected = {("a", 11, 5, True), ("b", 2, 1, False), (None, 1, 1, False)}
    assert set(map(tuple, log.current(spark).collect())) == expected
    assert log.compact(spark, 1) == 1
    assert set(map(tuple, log.current(spark).collect())) == expected
    log.append(spark.createDataFrame([("b", 5, 9, False)], schema), 2)
    assert ("b", 7, 9, False) in set(map(tuple, log.current(spark).collect()))


def test_streams_keep_no_state(spark, scratch):
    out = _run_twice(spark, scratch, jobs.start_order_totals)
    assert not os.path.exists(os.path.join(out, "checkpoint", "state"))


def test_a_batch_writes_one_file_for_a_day(spark, scratch):
    from tillroll.streaming.changelog import PartialSums
    log = PartialSums(f"{scratch}/days", ["day", "InvoiceNo"], ["day"], {"lines": "sum"})
    rows = [(T(2011, 1, 1 + i % 2).date(), str(i), 1) for i in range(40)]
    log.append(spark.createDataFrame(rows, "day date, InvoiceNo string, lines long").repartition(8), 0)
    assert sorted(log.touched(spark, 0)) == ["2011-01-01", "2011-01-02"]
    for day in log.touched(spark, 0):
        assert sum(n.endswith(".parquet") for n in os.listdir(f"{log.log_path}/_epoch=0/day={day}")) == 1
    assert log.current(spark).count() == 40
