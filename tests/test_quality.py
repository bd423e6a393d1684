import os

from tests.helpers import same_rows
from tillroll.operators import quality
from tillroll.operators.cleaning import RAW_FIELD_NAMES
from tillroll.plans.quality import CLEAN_FIELD_NAMES, quality_report
from tillroll.sources.csv import read_raw_csv

# Made-up invoice rows for the test; the third row has an unparseable date.
HAND_CSV = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    '100,A,"7"" FRAME, RED",2,2011-01-03 10:00:00,1.5,1.0,UK\n'
    "C101,A,\t,-1,2011-01-04 10:00:00,1.5,1,UK\n"
    "C101,B,,-1,junk,2.0,,UK\n"
    "102,C,,-5,2011-01-05 10:00:00,0,,UK\n"
    "c103,A,MUG,0,2011-01-02 10:00:00,1.0,2,FR\n"
)

EXPECTED = {
    "rows": (5, 4, -1), "cols": (8, 10, 2), "unique_customers": (2, 3, 1),
    "unique_products": (3, 2, -1), "unique_invoices": (4, 3, -1),
    "credit_invoices_cnt": (2, 2, 0), "qty_negative_cnt": (3, 2, -1), "qty_zero_cnt": (1, 1, 0),
    "unitprice_le0_cnt": (1, 0, -1), "desc_missing_cnt": (2, 0, -2),
    "desc_blank_cnt": (3, 0, -3), "customerid_missing_cnt": (2, 0, -2),
    "customerid_missing_pct": (40, 0, -40), "isreturn_true_cnt": (None, 2, None),
    "isreturn_true_pct": (None, 50, None), "totalprice_negative_cnt": (None, 2, None),
    "totalprice_zero_cnt": (None, 1, None),
}


def _clean_from_raw(raw):
    from pyspark.sql import functions as F
    from tillroll.operators.cleaning import clean_lines
    typed = raw.select(
        F.lit(0).cast("bigint").alias("line_id"),
        *[F.col(n).alias(s) for n, s in zip(RAW_FIELD_NAMES, [
            "invoice_no", "stock_code", "description", "quantity", "invoice_date",
            "unit_price", "customer_id", "country"])])
    return clean_lines(typed).select(*CLEAN_FIELD_NAMES)


def test_hand_computed_quality_report(spark, scratch):
    path = os.path.join(scratch, "raw.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HAND_CSV)
    raw = read_raw_csv(spark, path)
    assert raw.count() == 5
    report = {r.metric: r for r in quality_report(raw, _clean_from_raw(raw)).collect()}
    assert len(report) == 19
    for metric, (rv, cv, d) in EXPECTED.items():
        r = report[metric]
        assert same_rows([(r.raw_value, r.clean_value, r.delta)],
                         [(None if rv is None else float(rv), float(cv),
                           None if d is None else float(d))]), metric
    assert str(report["date_min"].raw_time) == "2011-01-02 10:00:00"
    assert str(report["date_max"].clean_time) == "2011-01-04 10:00:00"
    assert report["date_max"].delta == -86400.0 and report["date_min"].delta == 0.0
    assert [r.ordinal for r in sorted(report.values(), key=lambda r: r.ordinal)] == list(range(1, 20))


def test_empty_and_missing_columns(spark):
    empty = spark.createDataFrame([], "InvoiceNo string, CustomerID string")
    m = {r.metric: r.value for r in quality.quality_metrics(empty).collect()}
    assert m["customerid_missing_pct"] == 0.0 and m["rows"] == 0
    no_cust = spark.createDataFrame([("1", "A")], "InvoiceNo string, StockCode string")
    m = {r.metric: r.value for r in quality.quality_metrics(no_cust).collect()}
    assert m["unique_customers"] is None
    assert "customerid_missing_cnt" not in m and "customerid_missing_pct" not in m


def test_percent_display(spark):
    rep = spark.createDataFrame(
        [(15, "customerid_missing_pct", 24.926694, 0.0, None, None, -24.926694),
         (17, "isreturn_true_pct", None, 1.72, None, None, None)],
        "ordinal int, metric string, raw_value double, clean_value double, "
        "raw_time timestamp_ntz, clean_time timestamp_ntz, delta double")
    shown = {r.metric: (r.raw, r.clean) for r in quality.format_percent_metrics(rep).collect()}
    assert shown["customerid_missing_pct"] == ("24.93%", "0.00%")
    assert shown["isreturn_true_pct"] == (None, "1.72%")


def test_csv_round_trip_keeps_quotes_blanks_and_nulls(spark, scratch):
    from tests.helpers import T, lines_df, same_rows
    from tillroll.operators.cleaning import clean_lines
    from tillroll.sources.csv import read_clean_csv, write_csv
    rows = [
        (1, "100", "A", '7" FRAME, RED', 2, T(2011, 1, 3, 10), 1.5, "1", "UK", T(2011, 1, 3)),
        (2, "101", "B", " LEADING AND TRAILING ", 1, None, 2.0, None, "Côte d'Ivoire",
         T(2011, 1, 3)),
        (3, "102", "C", "LINE\nBREAK", 3, T(2011, 1, 4, 9, 30), 0.5, "2.0", "FR", T(2011, 1, 4)),
    ]
    clean = clean_lines(lines_df(spark, rows))
    write_csv(clean, f"{scratch}/csv")
    back = read_clean_csv(spark, f"{scratch}/csv")
    assert same_rows(back.collect(), clean.collect())


def test_csv_files_stay_small_enough_for_one_task(spark, scratch, monkeypatch):
    from tillroll.sources import csv
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    csv.write_csv(spark.range(95).coalesce(1), f"{scratch}/ids")
    files = [name for name in os.listdir(f"{scratch}/ids") if name.endswith(".csv")]
    assert len(files) == 10
    assert spark.read.option("header", "true").csv(f"{scratch}/ids").distinct().count() == 95
