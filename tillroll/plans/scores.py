"""Evaluation jobs over the outside model's return scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import evaluation, scores
from tillroll.plans.lines import ORDERS_CTE, orders_of
from tillroll.plans.sql import CURRENT_SCORES_CTE, with_clean, with_scores
from tillroll.session import job_dir, materialize
from tillroll.sources import tables
from tillroll.sources.csv import write_csv

DEFAULT_MODEL = "m2011_a"


def _scored(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL) -> DataFrame:
    """Current labelled scores of one model, stored once for the evaluation
    jobs that read them more than once."""
    return materialize(scores.labelled_scores(tables.return_scores(spark, data_dir),
                                              model_version))


def current_scores(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Latest score per model and invoice, merged into a current-score table,
    which ``store_dir`` keeps from call to call."""
    from tillroll.plans.score_store import ScoreStore
    store = ScoreStore(spark, store_dir or job_dir(spark, "score_store"))
    store.merge(tables.return_scores(spark, data_dir))
    return store.current()


def prediction_table(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL
                     ) -> DataFrame:
    """Outside scores joined to their orders, written as headed CSV."""
    cur = scores.labelled_scores(tables.return_scores(spark, data_dir), model_version)
    table = scores.prediction_table(cur, orders_of(spark, data_dir))
    out = job_dir(spark, "prediction_table")
    write_csv(table, f"{out}/csv")
    return spark.read.schema(
        "InvoiceNo string, CustomerID string, Country string, TrueReturn int, "
        "PredictedReturn int, ProbReturn double").option("header", "true") \
        .option("escape", '"').csv(f"{out}/csv")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the outside scores."""
    return evaluation.roc_auc(_scored(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram ROC area for very large score tables."""
    return evaluation.approx_roc_auc(_scored(spark, data_dir))


def predict_label(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """0/1 predictions of the outside scores at a threshold."""
    return evaluation.predict_label(_scored(spark, data_dir), threshold).select(
        "invoice_no", "score", "label", "predicted")


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Actual against predicted class counts."""
    return evaluation.confusion_matrix(evaluation.predict_label(_scored(spark, data_dir), threshold))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support and their means."""
    return evaluation.classification_report(evaluation.predict_label(_scored(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points."""
    return evaluation.roc_curve(_scored(spark, data_dir))


def curve_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under the ROC points."""
    return evaluation.curve_auc(evaluation.roc_curve(_scored(spark, data_dir)))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve points."""
    return evaluation.precision_recall_curve(_scored(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score threshold with the best return-class F1."""
    return evaluation.best_f1_threshold(_scored(spark, data_dir))


def auc_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the outside scores per country."""
    out = evaluation.roc_auc(_scored(spark, data_dir), by=["country"])
    return out.select("country", F.col("positives").alias("_p"), "negatives", "auc").select(
        "country", (F.col("_p") + F.col("negatives")).alias("scored"),
        F.col("_p").alias("positives"), "auc")


def auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the outside scores per month of the scored invoice."""
    months = scores.invoice_months(tables.invoice_lines(spark, data_dir))
    scored = _scored(spark, data_dir).join(months, "invoice_no", "inner")
    out = evaluation.roc_auc(scored, by=["month"])
    return out.select("month", (F.col("positives") + F.col("negatives")).alias("scored"),
                      "positives", "auc")


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How completely each outside model scores the invoices."""
    return scores.score_coverage(tables.return_scores(spark, data_dir),
                                 tables.invoice_lines(spark, data_dir))


CURRENT_SCORES_SQL = """
SELECT score_id, model_version, invoice_no, customer_id, country, score, scored_at, rescored
FROM (SELECT *, row_number() OVER (PARTITION BY model_version, invoice_no
                                   ORDER BY scored_at DESC, score_id DESC) AS rn,
             COUNT(*) OVER (PARTITION BY model_version, invoice_no) AS rescored
      FROM return_scores) WHERE rn = 1"""

_PAIRS = """
SELECT {keys} (SUM(CASE WHEN a.label = 1 AND b.label = 0 THEN
          CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END END))
       / NULLIF(SUM(CASE WHEN a.label = 1 AND b.label = 0 THEN 1.0 END), 0) AS auc"""

ROC_AUC_SQL = with_scores("""
, c AS (SELECT score, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY 1),
cum AS (SELECT *, SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
        FROM c),
t AS (SELECT SUM(pos) AS P, SUM(neg) AS N, SUM(pos * (COALESCE(below, 0) + 0.5 * neg)) AS num FROM cum)
SELECT CASE WHEN P > 0 AND N > 0 THEN num / (P * N) END AS auc,
       CAST(COALESCE(P, 0) AS BIGINT) AS positives, CAST(COALESCE(N, 0) AS BIGINT) AS negatives
FROM t""")

PREDICT_LABEL_SQL = with_scores("""
SELECT invoice_no, score, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted FROM scored""")

CONFUSION_MATRIX_SQL = with_scores("""
, g AS (SELECT * FROM (VALUES (0, 'No Return'), (1, 'Return')) t(k, name))
SELECT a.name AS actual, p.name AS predicted,
       (SELECT COUNT(*) FROM scored s WHERE s.label = a.k
          AND (CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END) = p.k) AS count
FROM g a, g p""")

_ROC_CTES = """
, c AS (SELECT score, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY 1),
cum AS (SELECT score, pos, neg,
               SUM(pos) OVER (ORDER BY score DESC) AS tp, SUM(neg) OVER (ORDER BY score DESC) AS fp,
               lead(pos) OVER (ORDER BY score DESC) AS npos, lead(neg) OVER (ORDER BY score DESC) AS nneg,
               row_number() OVER (ORDER BY score DESC) AS i, COUNT(*) OVER () AS m,
               SUM(pos) OVER () AS P, SUM(neg) OVER () AS N FROM c),
k AS (SELECT * FROM cum WHERE P > 0 AND N > 0
        AND (i = 1 OR i = m OR NOT (pos = npos AND neg = nneg)))"""

_ROC_SELECT = """
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
WHERE (SELECT COUNT(*) FROM k) > 0
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER), score, fp / N, tp / P FROM k"""

ROC_CURVE_SQL = with_scores(_ROC_CTES + _ROC_SELECT)

CURVE_AUC_SQL = with_scores(_ROC_CTES + ", roc AS (" + _ROC_SELECT + """),
steps AS (SELECT (fpr - lag(fpr) OVER (ORDER BY point)) * (tpr + lag(tpr) OVER (ORDER BY point)) / 2
                 AS a FROM roc)
SELECT CASE WHEN (SELECT COUNT(*) FROM roc) > 0 THEN COALESCE(SUM(a), 0) END AS auc,
       (SELECT COUNT(*) FROM roc) AS points FROM steps""")

CLASSIFICATION_REPORT_SQL = with_scores("""
, m AS (SELECT count_if(label = 0 AND score <= 0.5) AS tn, count_if(label = 0 AND score > 0.5) AS fp,
               count_if(label = 1 AND score <= 0.5) AS fn, count_if(label = 1 AND score > 0.5) AS tp
        FROM scored),
r AS (SELECT *, tn + fp + fn + tp AS n,
        CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1 FROM m),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
                CASE WHEN n = 0 THEN 0 ELSE (tn + fp) / n END AS w0,
                CASE WHEN n = 0 THEN 0 ELSE (tp + fn) / n END AS w1 FROM r)
SELECT '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0 ELSE (tn + tp) / n END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n FROM f""")

PREDICTION_TABLE_SQL = with_clean(ORDERS_CTE + """,
""" + CURRENT_SCORES_CTE.strip() + """
SELECT o.InvoiceNo, o.CustomerID, o.Country, CAST(o.IsReturn AS INTEGER) AS TrueReturn,
       CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END AS PredictedReturn, s.score AS ProbReturn
FROM orders o JOIN scored s ON s.invoice_no = o.InvoiceNo
 AND COALESCE(s.customer_id, 'ANONYMOUS') = o.CustomerID AND s.country = o.Country""")

PRECISION_RECALL_CURVE_SQL = with_scores("""
, c AS (SELECT score, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY 1),
cum AS (SELECT score, SUM(pos) OVER (ORDER BY score DESC) AS tp, SUM(neg) OVER (ORDER BY score DESC) AS fp,
               row_number() OVER (ORDER BY score) - 1 AS point, COUNT(*) OVER () AS m,
               SUM(pos) OVER () AS P FROM c)
SELECT CAST(point AS INTEGER) AS point, score AS threshold, tp / (tp + fp) AS precision,
       tp / P AS recall FROM cum WHERE P > 0
UNION ALL
SELECT CAST(MAX(m) AS INTEGER), NULL::DOUBLE, 1.0, 0.0 FROM cum WHERE P > 0 HAVING COUNT(*) > 0""")

BEST_F1_THRESHOLD_SQL = with_scores("""
, c AS (SELECT score, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY 1),
cum AS (SELECT score, SUM(pos) OVER (ORDER BY score DESC) AS tp, SUM(neg) OVER (ORDER BY score DESC) AS fp,
               SUM(pos) OVER () AS P FROM c),
m AS (SELECT score, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN P = 0 THEN 0 ELSE tp / P END AS recall,
             2 * tp / (tp + fp + P) AS f1 FROM cum WHERE P > 0)
SELECT t.threshold, t.precision, t.recall, t.f1 FROM (SELECT 1) d LEFT JOIN (
  SELECT score AS threshold, precision, recall, f1 FROM m ORDER BY f1 DESC, score DESC LIMIT 1) t ON true""")

AUC_BY_COUNTRY_SQL = with_scores("""
, c AS (SELECT country, score, SUM(label) AS pos, SUM(1 - label) AS neg FROM scored GROUP BY 1, 2),
cum AS (SELECT *, SUM(neg) OVER (PARTITION BY country ORDER BY score
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM c)
SELECT country, CAST(SUM(pos + neg) AS BIGINT) AS scored, CAST(SUM(pos) AS BIGINT) AS positives,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (COALESCE(below, 0) + 0.5 * neg)) / (SUM(pos) * SUM(neg)) END AS auc
FROM cum GROUP BY 1""")

AUC_BY_MONTH_SQL = with_scores("""
, mo AS (SELECT invoice_no, CAST(date_trunc('month', MAX(invoice_date)) AS DATE) AS month
         FROM invoice_lines WHERE invoice_date IS NOT NULL GROUP BY 1),
c AS (SELECT month, score, SUM(label) AS pos, SUM(1 - label) AS neg
      FROM scored JOIN mo USING (invoice_no) GROUP BY 1, 2),
cum AS (SELECT *, SUM(neg) OVER (PARTITION BY month ORDER BY score
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM c)
SELECT month, CAST(SUM(pos + neg) AS BIGINT) AS scored, CAST(SUM(pos) AS BIGINT) AS positives,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (COALESCE(below, 0) + 0.5 * neg)) / (SUM(pos) * SUM(neg)) END AS auc
FROM cum GROUP BY 1""")

SCORE_COVERAGE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version, invoice_no
                                               ORDER BY scored_at DESC, score_id DESC) AS rn,
                        COUNT(*) OVER (PARTITION BY model_version, invoice_no) AS n
                 FROM return_scores) WHERE rn = 1),
known AS (SELECT DISTINCT invoice_no FROM invoice_lines),
k AS (SELECT cur.*, known.invoice_no IS NOT NULL AS is_known
      FROM cur LEFT JOIN known USING (invoice_no))
SELECT model_version, (SELECT COUNT(*) FROM known) AS invoices,
       count_if(is_known AND score IS NOT NULL) AS scored,
       count_if(is_known AND score IS NOT NULL) / (SELECT COUNT(*) FROM known) AS coverage,
       count_if(NOT is_known) AS unknown, count_if(n > 1) AS rescored,
       count_if(score IS NULL) AS null_current
FROM k GROUP BY 1"""
