"""Each job with reference SQL is compared with DuckDB over the same tables."""

import duckdb
import pytest

from tests.helpers import same_rows
from tillroll.plans import (changes, customers, daily, lines, quality, reports, returns, sales, scores,
                            training)

CASES = [
    ("data_quality_report", quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    ("clean_invoice_lines", lines.clean_invoice_lines, lines.CLEAN_INVOICE_LINES_SQL),
    ("build_order_features", lines.build_order_features, lines.BUILD_ORDER_FEATURES_SQL),
    ("rejected_price_lines", lines.rejected_lines, lines.REJECTED_PRICE_LINES_SQL),
    ("preview_rows", lines.preview_rows, lines.PREVIEW_ROWS_SQL),
    ("monthly_quality_metrics", quality.monthly_quality_metrics, quality.MONTHLY_QUALITY_METRICS_SQL),
    ("distinct_entities", quality.distinct_entities, quality.DISTINCT_ENTITIES_SQL),
    ("profile_describe", quality.profile_describe, quality.PROFILE_DESCRIBE_SQL),
    ("late_arrival_report", reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    ("duplicate_line_report", reports.duplicate_line_report, reports.DUPLICATE_LINE_REPORT_SQL),
    ("description_variants", reports.description_variants, reports.DESCRIPTION_VARIANTS_SQL),
    ("customer_multi_country", reports.customer_multi_country, reports.CUSTOMER_MULTI_COUNTRY_SQL),
    ("service_code_lines", reports.service_code_lines, reports.SERVICE_CODE_LINES_SQL),
    ("return_reason_mix", reports.return_reason_mix, reports.RETURN_REASON_MIX_SQL),
    ("feed_redelivery_report", reports.feed_redelivery_report, reports.FEED_REDELIVERY_REPORT_SQL),
    ("ingest_invoice_feed", reports.ingest_invoice_feed, reports.INGEST_INVOICE_FEED_SQL),
    ("quarantine_feed_rows", reports.quarantine_feed_rows, reports.QUARANTINE_FEED_ROWS_SQL),
    ("upsert_line_changes", changes.upsert_line_changes, changes.UPSERT_LINE_CHANGES_SQL),
    ("orphan_line_changes", changes.orphan_line_changes, changes.ORPHAN_LINE_CHANGES_SQL),
    ("credit_invoice_share", sales.credit_invoice_share, sales.CREDIT_INVOICE_SHARE_SQL),
    ("monthly_sales", sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    ("weekly_sales", sales.weekly_sales, sales.WEEKLY_SALES_SQL),
    ("monthly_return_rate", sales.monthly_return_rate, sales.MONTHLY_RETURN_RATE_SQL),
    ("country_return_rate", sales.country_return_rate, sales.COUNTRY_RETURN_RATE_SQL),
    ("top_sold_products", sales.top_sold_products, sales.TOP_SOLD_PRODUCTS_SQL),
    ("top_returned_products", sales.top_returned_products, sales.TOP_RETURNED_PRODUCTS_SQL),
    ("bestseller_return_overlap", sales.bestseller_return_overlap,
     sales.BESTSELLER_RETURN_OVERLAP_SQL),
    ("product_return_rate", sales.product_return_rate, sales.PRODUCT_RETURN_RATE_SQL),
    ("country_monthly_sales", sales.country_monthly_sales, sales.COUNTRY_MONTHLY_SALES_SQL),
    ("customer_rfm", customers.customer_rfm, customers.CUSTOMER_RFM_SQL),
    ("rfm_distribution", customers.rfm_distribution, customers.RFM_DISTRIBUTION_SQL),
    ("monetary_segments", customers.monetary_segments, customers.MONETARY_SEGMENTS_SQL),
    ("segment_summary", customers.segment_summary, customers.SEGMENT_SUMMARY_SQL),
    ("top_customers", customers.top_customers, customers.TOP_CUSTOMERS_SQL),
    ("return_within_30d_label", returns.return_within_30d_label,
     returns.RETURN_WITHIN_30D_LABEL_SQL),
    ("linked_return_gaps", returns.linked_return_gaps, returns.LINKED_RETURN_GAPS_SQL),
    ("current_scores", scores.current_scores, scores.CURRENT_SCORES_SQL),
    ("roc_auc", scores.roc_auc, scores.ROC_AUC_SQL),
    ("predict_label", scores.predict_label, scores.PREDICT_LABEL_SQL),
    ("confusion_matrix", scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    ("roc_curve", scores.roc_curve, scores.ROC_CURVE_SQL),
    ("precision_recall_curve", scores.precision_recall_curve, scores.PRECISION_RECALL_CURVE_SQL),
    ("best_f1_threshold", scores.best_f1_threshold, scores.BEST_F1_THRESHOLD_SQL),
    ("auc_by_country", scores.auc_by_country, scores.AUC_BY_COUNTRY_SQL),
    ("auc_by_month", scores.auc_by_month, scores.AUC_BY_MONTH_SQL),
    ("score_coverage", scores.score_coverage, scores.SCORE_COVERAGE_SQL),
    ("profile_columns", quality.profile_columns, quality.PROFILE_COLUMNS_SQL),
    ("dataset_profile", quality.dataset_profile, quality.DATASET_PROFILE_SQL),
    ("customer_return_profile", customers.customer_return_profile,
     customers.CUSTOMER_RETURN_PROFILE_SQL),
    ("sales_by_weekday_hour", customers.sales_by_weekday_hour, customers.SALES_BY_WEEKDAY_HOUR_SQL),
    ("customer_order_gaps", customers.customer_order_gaps, customers.CUSTOMER_ORDER_GAPS_SQL),
    ("customer_timeline", customers.customer_timeline, customers.CUSTOMER_TIMELINE_SQL),
    ("build_training_set", training.build_training_set, training.BUILD_TRAINING_SET_SQL),
    ("class_balance", training.class_balance, training.CLASS_BALANCE_SQL),
    ("country_index", training.country_index, training.COUNTRY_INDEX_SQL),
    ("feature_monthly_means", training.feature_monthly_means, training.FEATURE_MONTHLY_MEANS_SQL),
    ("curve_auc", scores.curve_auc, scores.CURVE_AUC_SQL),
    ("classification_report", scores.classification_report, scores.CLASSIFICATION_REPORT_SQL),
    ("prediction_table", scores.prediction_table, scores.PREDICTION_TABLE_SQL),
    ("settle_returned_units", returns.settle_returned_units, returns.SETTLE_RETURNED_UNITS_SQL),
    ("products_bought_together", sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("cohort_retention", customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    ("feature_leakage_check", training.feature_leakage_check, training.FEATURE_LEAKAGE_CHECK_SQL),
    ("daily_feed_to_orders", daily.daily_feed_to_orders, daily.DAILY_FEED_TO_ORDERS_SQL),
    ("return_window_compliance", returns.return_window_compliance,
     returns.RETURN_WINDOW_COMPLIANCE_SQL),
    ("export_clean_lines_csv", lines.export_clean_lines_csv, lines.CLEAN_INVOICE_LINES_SQL),
]

TABLES = ["invoice_lines", "invoice_feed", "line_changes", "return_scores"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    got = df.collect()
    con = _duck(path)
    expected = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    assert same_rows(got, expected), name
