"""Plan shape checks: built-in expressions only, and pruned scans."""

import pytest

from tillroll.plans import customers, lines, quality, reports, sales, scores

JOBS = [lines.orders_of, quality.profile_describe, reports.duplicate_line_report,
        sales.monthly_sales, customers.monetary_segments, scores.roc_curve,
        scores.auc_by_month]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udfs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_monthly_sales_reads_only_needed_columns(spark, small_dir):
    plan = _plan(sales.monthly_sales(spark, small_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("loaded_at", "description", "stock_code", "line_id"):
        assert unused not in schema


def _window_partitions(plan):
    """Partition specs of the Window nodes in a physical plan string."""
    specs = []
    for line in plan.split("\n"):
        text = line.strip(" :+-")
        if text.startswith("Window ["):
            depth, groups, start = 0, [], None
            for i, ch in enumerate(text):
                if ch == "[":
                    if depth == 0:
                        start = i + 1
                    depth += 1
                elif ch == "]":
                    depth -= 1
                    if depth == 0:
                        groups.append(text[start:i])
            specs.append(groups[1] if len(groups) > 1 else "")
    return specs


SKEW_SENSITIVE = [lines.orders_of, reports.duplicate_line_report]


@pytest.mark.parametrize("job", SKEW_SENSITIVE, ids=[j.__name__ for j in SKEW_SENSITIVE])
def test_windows_over_lines_are_partitioned(spark, small_dir, job):
    specs = _window_partitions(_plan(job(spark, small_dir)))
    assert all(spec.strip() for spec in specs), specs


def test_history_window_is_split_below_the_customer(spark, small_dir):
    from tillroll.operators.cleaning import clean_lines
    from tillroll.operators.orders import orders_with_history
    from tillroll.sources import tables
    hist = orders_with_history(clean_lines(tables.invoice_lines(spark, small_dir)))
    specs = _window_partitions(_plan(hist))
    # The per-order window is keyed by customer and hour bucket; only the
    # small per-bucket summary is windowed by customer alone.
    assert any("CustomerID" in s and "_bucket" in s for s in specs)
    assert all(s.strip() for s in specs)


def _assert_lines_meet_before_aggregation(df):
    above, *below = _plan(df).split("Exchange hashpartitioning")
    assert "Aggregate" in above and len(below) == 1 and "Aggregate" not in below[0]


def test_order_lines_are_shuffled_once_and_not_aggregated_where_read(spark, small_dir):
    from tillroll.operators.orders import basket_rollup
    _assert_lines_meet_before_aggregation(basket_rollup(lines.clean_lines_of(spark, small_dir)))


def test_repeated_lines_meet_before_they_are_counted(spark, small_dir):
    _assert_lines_meet_before_aggregation(reports.duplicate_line_report(spark, small_dir))


def test_return_linking_windows_use_time_buckets(spark, small_dir):
    from tillroll.plans import returns
    for job in (returns.linked_return_gaps, returns.return_within_30d_label):
        specs = _window_partitions(_plan(job(spark, small_dir)))
        # Line-level windows are keyed by (customer, product, time bucket);
        # a window by (customer, product) alone only runs over the
        # per-bucket summary, one row per pair and bucket.
        assert any("_b" in s for s in specs), specs
        assert all("CustomerID" in s and "StockCode" in s for s in specs), specs


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from tests.helpers import same_rows
    from tillroll.plans import reports, returns
    jobs = [lines.orders_of, reports.late_arrival_report, returns.linked_return_gaps,
            reports.ingest_invoice_feed, sales.weekly_sales]
    before = [job(spark, small_dir).collect() for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [job(spark, small_dir).collect() for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for job, b, a in zip(jobs, before, after):
        assert same_rows(b, a), job.__name__
