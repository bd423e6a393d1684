"""Which orders come back within 30 days: risk of open orders, and models tested over the year."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import evaluation, labels, model
from tillroll.operators.dataset import NUMERIC_FEATURES
from tillroll.operators.orders import ORDER_KEYS, order_features
from tillroll.operators.ranking import number_rows
from tillroll.plans.io import persist_result, write_table
from tillroll.plans.lines import clean_lines_of
from tillroll.session import job_dir, materialize

CUTOFFS = ("2011-04-01 00:00:00", "2011-07-01 00:00:00", "2011-10-01 00:00:00")
HORIZON_DAYS = 30


def _labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale orders with the model's features, their value and whether one of their
    products came back, stored once for all models and scores."""
    clean = clean_lines_of(spark, data_dir)
    features = order_features(clean).select(*ORDER_KEYS, "TotalValue", *NUMERIC_FEATURES)
    return materialize(labels.return_within_horizon(clean, HORIZON_DAYS).join(features, ORDER_KEYS)
                       .withColumn("WindowEnd", F.col("InvoiceDate") + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")))


def _fit(train: DataFrame, params: model.BoostingParams) -> PipelineModel | None:
    """No model can be fitted on orders of one class."""
    if train.select("returned").distinct().count() < 2:
        return None
    return model.fit_return_model(train, "returned", params)


def _score(fitted: PipelineModel | None, orders: DataFrame, keep: list[str]) -> DataFrame:
    if fitted is None:
        return orders.select(*keep, F.lit(None).cast("double").alias("ProbReturn"))
    return model.score_orders(fitted, orders, keys=keep).select(*keep, "ProbReturn")


def open_order_return_risk(spark: SparkSession, data_dir: str,
                           params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """Orders whose 30-day return window is open and that had no return yet, the most
    likely to come back first. The model learns from all orders with a known outcome."""
    orders = _labelled_orders(spark, data_dir)
    fitted = _fit(orders.where("not censored"), params)
    scored = _score(fitted, orders.where("censored and returned = 0"),
                    [*ORDER_KEYS, "InvoiceDate", "WindowEnd", "TotalValue"])
    ranked = number_rows(scored, [F.desc_nulls_last("ProbReturn"), *map(F.asc, ORDER_KEYS)])
    return persist_result(spark, ranked.select(
        F.col("rank").cast("int").alias("rank"), *ORDER_KEYS, "InvoiceDate", "WindowEnd",
        F.col("TotalValue").alias("OrderValue"), "ProbReturn"), "open_order_risk", "orders")


def backtest_return_model(spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = CUTOFFS,
                          params: model.BoostingParams = model.BoostingParams()) -> DataFrame:
    """Retrain the 30-day return model at each cutoff and score the orders up to the next.

    A model learns from orders whose 30 days ended before its cutoff, as it could have
    then. All models read one stored table and are fitted side by side, since boosting
    leaves most of a cluster idle. The ROC area and the precision and recall of both
    classes are stored per cutoff beside the scores.
    """
    orders = _labelled_orders(spark, data_dir).where("not censored")
    cutoffs = sorted(cutoffs)

    def scores(start: str, end: str | None) -> DataFrame:
        cut = F.lit(start).cast("timestamp_ntz")
        train = orders.where(F.col("WindowEnd") < cut)
        later = orders.where((F.col("InvoiceDate") >= cut)
                             & (F.lit(True) if end is None else F.col("InvoiceDate") < F.lit(end).cast("timestamp_ntz")))
        scored = _score(_fit(train, params), later, [*ORDER_KEYS, "returned"])
        return scored.select(*ORDER_KEYS, cut.alias("Cutoff"), F.lit(train.count()).cast("long").alias("TrainOrders"),
                             F.col("returned").alias("TrueReturn"), "ProbReturn")

    with ThreadPool(len(cutoffs)) as pool:
        parts = pool.starmap(inheritable_thread_target(spark)(scores), zip(cutoffs, [*cutoffs[1:], None]))
    out = job_dir(spark, "return_model_backtest")
    for part in parts:
        part.write.mode("append").parquet(f"{out}/scores")
    stored = spark.read.parquet(f"{out}/scores")
    scored = stored.where("ProbReturn is not null").select(
        "Cutoff", F.col("TrueReturn").alias("label"), F.col("ProbReturn").alias("score"),
        (F.col("ProbReturn") > 0.5).cast("int").alias("predicted"))
    write_table(evaluation.roc_auc(scored, by=["Cutoff"]), f"{out}/roc_auc")
    for cutoff in cutoffs:
        cut = F.lit(cutoff).cast("timestamp_ntz")
        evaluation.classification_report(scored.where(F.col("Cutoff") == cut)).withColumn("Cutoff", cut).write.mode(
            "append").parquet(f"{out}/classification_report")
    return stored
