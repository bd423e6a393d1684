
from tests.helpers import T, lines_df
from tillroll.operators.cleaning import CLEAN_COLUMNS, clean_lines, rejected_price_lines
from tillroll.sources import tables


def test_clean_rules_on_odd_rows(spark):
    rows = [
        (1, "100", "A", "\t", 2, T(2011, 1, 3, 10), 1.5, "2000123.0", "UK", T(2011, 1, 3)),
        (2, "C101", "A", "  ", -1, T(2011, 1, 4), 1.5, None, "UK", T(2011, 1, 4)),
        (3, "c102", "B", "MUG ", 1, None, 2.0, "7.0.0", "FR", T(2011, 1, 4)),
        (4, "103", "B", "MUG", 1, T(2011, 1, 5), 0.0, "1", "FR", T(2011, 1, 5)),
        (5, "104", "B", None, 1, T(2011, 1, 5), None, "1", "FR", T(2011, 1, 5)),
        (6, "105", "B", "JUG", 3, T(2011, 1, 5), -2.0, "1", "FR", T(2011, 1, 5)),
    ]
    clean = clean_lines(lines_df(spark, rows))
    assert clean.columns == CLEAN_COLUMNS
    got = {r.line_id: r for r in clean.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].Description == "(No description)" and got[1].CustomerID == "2000123"
    assert got[2].Description == "(No description)" and got[2].CustomerID == "ANONYMOUS"
    assert got[2].IsReturn and got[2].TotalPrice == -1.5
    assert not got[3].IsReturn and got[3].Description == "MUG " and got[3].CustomerID == "7.0"
    assert got[3].InvoiceDate is None
    rejected = {r.line_id: (r.reason, r.kind) for r in rejected_price_lines(lines_df(spark, rows)).collect()}
    assert rejected == {4: ("zero_price", "sale"), 5: ("missing_price", "sale"),
                        6: ("negative_price", "sale")}


def test_clean_and_rejected_partition_the_input(spark, odd_dir):
    lines = tables.invoice_lines(spark, odd_dir)
    n = lines.count()
    assert clean_lines(lines).count() + rejected_price_lines(lines).count() == n
    ids = clean_lines(lines).select("line_id").union(rejected_price_lines(lines).select("line_id"))
    assert ids.distinct().count() == n


def test_filter_reaches_the_scan(spark, small_dir):
    plan = clean_lines(tables.invoice_lines(spark, small_dir))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "unit_price" in plan.split("PushedFilters")[1][:200]
    assert "loaded_at" not in plan.split("ReadSchema")[1][:400]
