from tillroll.operators.feed import quarantined_feed_rows, redelivery_report, valid_feed_lines

FEED_SCHEMA = ("feed_file string, row_num bigint, invoice_no string, stock_code string, "
               "description string, quantity string, invoice_date string, unit_price string, "
               "customer_id string, country string")

# Made-up delivered rows covering each parsing rule; f1 row 1 is delivered twice.
ROWS = [
    ("f1", 1, "9001", "A1", " MUG ", " 6 ", "12/1/2010 8:26", "2.55", "2000123.0", "UK"),
    ("f1", 1, "9001", "A1", " MUG ", " 6 ", "12/1/2010 8:26", "2.55", "2000123.0", "UK"),
    ("f1", 2, "9001", "A2", "NA", "3.0", "2010-12-01 08:26:00", "", "", "UK"),
    ("f1", 3, "9001", "A3", "   ", "-2", "", "N/A", "17", ""),
    ("f1", 4, "9001", "A4", "X", "two", "01.12.2010 08:26", "2,55", "12a", "UK"),
    ("f2", 1, "", "NA", "X", "", "2/30/2011 10:00", "1", "1", "UK"),
    ("f2", 2, "9002", "A5", "X", "1", "tbc", "-1.5", "3", "UK"),
]


def test_parse_and_validate(spark):
    feed = spark.createDataFrame(ROWS, FEED_SCHEMA)
    valid = {(r.feed_file, r.row_num): r for r in valid_feed_lines(feed).collect()}
    assert sorted(valid) == [("f1", 1), ("f1", 2), ("f1", 3)]
    r = valid[("f1", 1)]
    assert (r.quantity, r.unit_price, r.customer_id, r.description) == (6, 2.55, "2000123", " MUG ")
    assert str(r.invoice_date) == "2010-12-01 08:26:00"
    r = valid[("f1", 2)]
    assert r.description is None and r.quantity == 3 and r.unit_price is None
    assert str(r.invoice_date) == "2010-12-01 08:26:00" and r.customer_id is None
    r = valid[("f1", 3)]
    assert r.description is None and r.quantity == -2 and r.country is None
    bad = {(r.feed_file, r.row_num): r for r in quarantined_feed_rows(feed).collect()}
    assert bad[("f1", 4)].bad_fields == "quantity,invoice_date,unit_price,customer_id"
    assert bad[("f2", 1)].bad_fields == "invoice_no,stock_code,quantity,invoice_date"
    assert bad[("f2", 2)].bad_fields == "invoice_date"
    assert bad[("f1", 4)].raw_line == "9001|A4|X|two|01.12.2010 08:26|2,55|12a|UK"
    assert len(valid) + len(bad) == 6


def test_redelivery_report(spark):
    feed = spark.createDataFrame(ROWS, FEED_SCHEMA)
    rep = redelivery_report(feed).collect()
    assert [(r.feed_file, r.rows, r.stored_rows, r.repeated_rows, r.copies) for r in rep] == [
        ("f1", 4, 5, 1, 2)]
