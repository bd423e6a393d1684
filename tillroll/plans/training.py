"""Training-set, model and end-to-end jobs."""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import dataset, evaluation, labels, model
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.orders import ORDER_KEYS, order_features
from tillroll.plans.io import write_table
from tillroll.plans.lines import ORDERS_CTE
from tillroll.plans.sql import with_clean
from tillroll.session import job_dir
from tillroll.sources import tables
from tillroll.sources.csv import write_csv

_LOCK = threading.Lock()
# Fitted models per (application, input folder and state, cutoff, target):
# fitting 100 trees is the slowest step, so one session fits each model once
# and again only when the lines change.
_MODELS: dict[tuple, tuple[PipelineModel, DataFrame]] = {}


def training_rows(spark: SparkSession, data_dir: str,
                  cutoff: str = dataset.DEFAULT_CUTOFF) -> DataFrame:
    """Orders with features, label and split (the orders are materialised once)."""
    clean = clean_lines(tables.invoice_lines(spark, data_dir))
    return dataset.training_set(order_features(clean), cutoff)


def build_training_set(spark: SparkSession, data_dir: str,
                       cutoff: str = dataset.DEFAULT_CUTOFF) -> DataFrame:
    """Features, label and chronological split per order; the split sizes and
    label shares are stored next to it."""
    out = job_dir(spark, "training_set")
    write_table(training_rows(spark, data_dir, cutoff), f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_table(dataset.split_sizes(rows), f"{out}/split_sizes")
    write_table(dataset.class_balance(rows).orderBy("part", F.desc("share")),
                f"{out}/class_balance")
    return rows


def feature_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order columns that give the return label away by themselves."""
    return dataset.feature_leakage(order_features(clean_lines(tables.invoice_lines(spark, data_dir))))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of return and non-return orders overall, in train and in test."""
    return dataset.class_balance(training_rows(spark, data_dir))


def country_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category index of Country as the model encodes it."""
    return dataset.country_index(training_rows(spark, data_dir))


def feature_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of the numeric features, to watch drift."""
    return dataset.feature_monthly_means(training_rows(spark, data_dir))


def _stored_training_rows(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    path = f"{job_dir(spark, 'model_input')}/rows"
    write_table(training_rows(spark, data_dir, cutoff), path)
    return spark.read.parquet(path)


def _input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Changes when a file of the invoice lines is added, removed or rewritten.

    Lists the files; without their content, no line is read.
    """
    files = spark.read.format("binaryFile").load(tables.table_path(data_dir, tables.INVOICE_LINES)).select(
        "path", "length", "modificationTime")
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first())


def fitted_return_model(spark: SparkSession, data_dir: str,
                        cutoff: str = dataset.DEFAULT_CUTOFF,
                        params: model.BoostingParams = model.BoostingParams()
                        ) -> tuple[PipelineModel, DataFrame]:
    """The classifier fitted on the training orders, and the stored training
    table it came from (fitted once per session, input and settings)."""
    key = (spark.sparkContext.applicationId, data_dir, _input_state(spark, data_dir), cutoff, params, "return")
    with _LOCK:
        if key not in _MODELS:
            rows = _stored_training_rows(spark, data_dir, cutoff)
            fitted = model.fit_return_model(rows.where(F.col("split") == "train"), "label", params)
            _MODELS[key] = (fitted, rows)
        return _MODELS[key]


def _predictions(fitted: PipelineModel, test: DataFrame, label: str) -> DataFrame:
    scored = model.score_orders(fitted, test, keys=[*ORDER_KEYS, label])
    return scored.select(*ORDER_KEYS, F.col(label).cast("int").alias("TrueReturn"),
                         "PredictedReturn", "ProbReturn")


def train_return_classifier(spark: SparkSession, data_dir: str,
                            cutoff: str = dataset.DEFAULT_CUTOFF) -> DataFrame:
    """Fit on training orders and export predictions for every test order as
    headed CSV; the ROC area and classification report are stored with it."""
    fitted, rows = fitted_return_model(spark, data_dir, cutoff)
    preds = _predictions(fitted, rows.where(F.col("split") == "test"), "label")
    out = job_dir(spark, "return_classifier")
    write_table(preds, f"{out}/predictions_table")
    stored = spark.read.parquet(f"{out}/predictions_table")
    write_csv(stored, f"{out}/predictions_csv")
    renamed = stored.select(F.col("TrueReturn").alias("label"), F.col("ProbReturn").alias("score"),
                            F.col("PredictedReturn").alias("predicted"))
    write_table(evaluation.roc_auc(renamed), f"{out}/roc_auc")
    write_table(evaluation.classification_report(renamed), f"{out}/classification_report")
    return stored


def model_diagnostics(spark: SparkSession, data_dir: str,
                      cutoff: str = dataset.DEFAULT_CUTOFF) -> DataFrame:
    """The tables behind the ROC curve, precision-recall curve, confusion
    matrix and split-count importance of the fitted classifier, stored under
    one folder and returned as one long table ``(table, x, y, label, value)``.
    """
    fitted, rows = fitted_return_model(spark, data_dir, cutoff)
    preds = _predictions(fitted, rows.where(F.col("split") == "test"), "label")
    out = job_dir(spark, "model_diagnostics")
    write_table(preds, f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    scored = stored.select(F.col("TrueReturn").alias("label"), F.col("ProbReturn").alias("score"),
                           F.col("PredictedReturn").alias("predicted"))
    roc = evaluation.roc_curve(scored)
    pr = evaluation.precision_recall_curve(scored)
    cm = evaluation.confusion_matrix(scored)
    imp = model.split_counts(spark, fitted, f"{out}/trees")
    parts = [
        roc.select(F.lit("roc_curve").alias("table"), F.col("fpr").alias("x"),
                   F.col("tpr").alias("y"), F.lit(None).cast("string").alias("label"),
                   F.col("threshold").alias("value"), F.col("point").alias("position")),
        pr.select(F.lit("precision_recall_curve"), F.col("recall"), F.col("precision"),
                  F.lit(None).cast("string"), F.col("threshold"), F.col("point")),
        cm.select(F.lit("confusion_matrix"), F.lit(None).cast("double"),
                  F.lit(None).cast("double"), F.concat_ws(" / ", "actual", "predicted"),
                  F.col("count").cast("double"), F.lit(None).cast("int")),
        imp.select(F.lit("feature_importance"), F.lit(None).cast("double"),
                   F.lit(None).cast("double"), F.col("feature"), F.col("splits").cast("double"),
                   F.col("rank")),
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.union(p)
    write_table(long, f"{out}/tables")
    return spark.read.parquet(f"{out}/tables")


def feature_importance(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top features of the fitted classifier by number of tree splits."""
    fitted, _ = fitted_return_model(spark, data_dir)
    return model.split_counts(spark, fitted, f"{job_dir(spark, 'feature_importance')}/trees", k)


def score_orders_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order (train and test) with the fitted classifier."""
    fitted, rows = fitted_return_model(spark, data_dir)
    return model.score_orders(fitted, rows).select(*ORDER_KEYS, "PredictedReturn", "ProbReturn")


def horizon_training_rows(spark: SparkSession, data_dir: str, cutoff: str,
                          horizon_days: int = 30) -> DataFrame:
    """Uncensored sale orders with the model features, the 30-day target and
    a leak-free split: train when the horizon ends before the cutoff, test
    from the cutoff on; orders whose horizon crosses the cutoff are unused."""
    clean = clean_lines(tables.invoice_lines(spark, data_dir))
    feats = dataset.training_set(order_features(clean), cutoff).drop("label", "split")
    lab = labels.return_within_horizon(clean, horizon_days).where(~F.col("censored"))
    rows = lab.select(*ORDER_KEYS, "returned").join(feats, ORDER_KEYS, "inner")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    horizon_end = F.col("InvoiceDate") + F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    split = (F.when(horizon_end < cut, "train").when(F.col("InvoiceDate") >= cut, "test"))
    return rows.withColumn("split", split).where(F.col("split").isNotNull())


def train_return_classifier_30d(spark: SparkSession, data_dir: str,
                                cutoff: str = dataset.DEFAULT_CUTOFF) -> DataFrame:
    """Predict a return within 30 days of a sale, exported as headed CSV."""
    params = model.BoostingParams()
    key = (spark.sparkContext.applicationId, data_dir, _input_state(spark, data_dir), cutoff, params, "30d")
    with _LOCK:
        if key not in _MODELS:
            path = f"{job_dir(spark, 'model_input_30d')}/rows"
            write_table(horizon_training_rows(spark, data_dir, cutoff), path)
            rows = spark.read.parquet(path)
            fitted = model.fit_return_model(rows.where(F.col("split") == "train"), "returned", params)
            _MODELS[key] = (fitted, rows)
        fitted, rows = _MODELS[key]
    preds = _predictions(fitted, rows.where(F.col("split") == "test"), "returned")
    out = job_dir(spark, "return_classifier_30d")
    write_table(preds, f"{out}/predictions_table")
    stored = spark.read.parquet(f"{out}/predictions_table")
    write_csv(stored, f"{out}/predictions_csv")
    return stored


def end_to_end_refresh(spark: SparkSession, data_dir: str,
                       cutoff: str = dataset.DEFAULT_CUTOFF) -> DataFrame:
    """Rebuild clean lines, orders, the training split, the model and the
    exported predictions in one run. Returns one row per stored output with
    its folder and row count."""
    out = job_dir(spark, "refresh")
    clean = clean_lines(tables.invoice_lines(spark, data_dir))
    write_table(clean, f"{out}/clean_lines")
    clean = spark.read.parquet(f"{out}/clean_lines")
    write_table(order_features(clean), f"{out}/orders")
    orders = spark.read.parquet(f"{out}/orders")
    write_table(dataset.training_set(orders, cutoff), f"{out}/training_set")
    rows = spark.read.parquet(f"{out}/training_set")
    fitted = model.fit_return_model(rows.where(F.col("split") == "train"), "label")
    fitted.write().overwrite().save(f"{out}/model")
    preds = _predictions(fitted, rows.where(F.col("split") == "test"), "label")
    write_csv(preds, f"{out}/predictions")
    outputs = [("clean_lines", clean), ("orders", orders), ("training_set", rows),
               ("predictions", spark.read.option("header", "true").csv(f"{out}/predictions"))]
    summary = None
    for name, df in outputs:
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(f"{out}/{name}").alias("path"), "rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary




_TRAINING_CTE = """,
ts AS (
  SELECT InvoiceNo, CustomerID, Country, InvoiceDate, UniqueProducts, AvgPrice, MaxPrice,
         MinPrice, CheapItemShare, Diversity, Month, Weekday, Hour, IsWeekend, Quarter, Recency,
         AbsBasketSize, AbsTotalValue, CAST(IsReturn AS INTEGER) AS label,
         CASE WHEN InvoiceDate < TIMESTAMP '2011-10-01 00:00:00' THEN 'train' ELSE 'test' END AS split
  FROM orders)
"""

BUILD_TRAINING_SET_SQL = with_clean(ORDERS_CTE + _TRAINING_CTE + "SELECT * FROM ts")

CLASS_BALANCE_SQL = with_clean(ORDERS_CTE + _TRAINING_CTE + """
, p AS (SELECT split AS part, label FROM ts UNION ALL SELECT 'all', label FROM ts)
SELECT part, label, COUNT(*) AS orders,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY part) AS share
FROM p GROUP BY 1, 2""")

COUNTRY_INDEX_SQL = with_clean(ORDERS_CTE + _TRAINING_CTE + """
SELECT Country, CAST(row_number() OVER (ORDER BY Country) - 1 AS INTEGER) AS index,
       COUNT(*) AS train_orders
FROM ts WHERE split = 'train' GROUP BY Country""")

FEATURE_MONTHLY_MEANS_SQL = with_clean(ORDERS_CTE + _TRAINING_CTE + """
, u AS (
  SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, split, feature, value
  FROM (SELECT InvoiceDate, split,
               CAST(UniqueProducts AS DOUBLE) AS UniqueProducts, AvgPrice, MaxPrice, MinPrice,
               CheapItemShare, Diversity, CAST(Month AS DOUBLE) AS Month,
               CAST(Weekday AS DOUBLE) AS Weekday, CAST(Hour AS DOUBLE) AS Hour,
               CAST(IsWeekend AS DOUBLE) AS IsWeekend, CAST(Quarter AS DOUBLE) AS Quarter, Recency,
               CAST(AbsBasketSize AS DOUBLE) AS AbsBasketSize, AbsTotalValue
        FROM ts WHERE InvoiceDate IS NOT NULL)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (UniqueProducts, AvgPrice, MaxPrice, MinPrice,
      CheapItemShare, Diversity, Month, Weekday, Hour, IsWeekend, Quarter, Recency,
      AbsBasketSize, AbsTotalValue)))
SELECT month, feature, AVG(value) AS mean, COUNT(value) AS non_null,
       CASE WHEN MIN(split) = MAX(split) THEN MIN(split) ELSE 'mixed' END AS split
FROM u GROUP BY 1, 2""")

FEATURE_LEAKAGE_CHECK_SQL = with_clean(ORDERS_CTE + """
, d AS (SELECT IsReturn, CAST(COLUMNS(* EXCLUDE (InvoiceNo, CustomerID, Country, InvoiceDate, IsReturn, PrevDate)) AS DOUBLE)
      FROM orders),
v AS (FROM d UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE IsReturn)))),
r AS (SELECT feature, IsReturn, x, rank() OVER w + (COUNT(*) OVER (PARTITION BY feature, round(x, 6)) - 1) / 2 AS place
      FROM v WHERE x IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY round(x, 6))),
s AS (SELECT feature, COUNT(*) AS n, count_if(IsReturn) AS p, SUM(place) FILTER (IsReturn) AS places FROM r GROUP BY 1),
a AS (SELECT feature, n, CASE WHEN p > 0 AND p < n THEN (places - p * (p + 1) / 2) / (p * (n - p)) END AS auc FROM s)
SELECT feature, COALESCE(n, 0) AS non_null, auc, COALESCE(auc >= 0.99 OR auc <= 0.01, false) AS leaks,
       feature NOT IN ('BasketSize', 'TotalValue', 'PastOrders', 'PastReturns', 'ReturnRate') AS in_model
FROM (SELECT DISTINCT feature FROM v) LEFT JOIN a USING (feature)""")
