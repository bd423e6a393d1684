"""Outside model scores: current score per invoice, labels, coverage and the
join to orders in the exported prediction layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ANONYMOUS, is_credit_note, safe_ratio
from tillroll.session import materialize

SCORE_COLUMNS = ["score_id", "model_version", "invoice_no", "customer_id", "country", "score",
                 "scored_at"]
PREDICTION_COLUMNS = ["InvoiceNo", "CustomerID", "Country", "TrueReturn", "PredictedReturn",
                      "ProbReturn"]


def current_scores(scores: DataFrame) -> DataFrame:
    """Latest score row per (model_version, invoice_no), ties to the larger
    score_id, with ``rescored`` = rows the pair had.

    One aggregation: ``max_by`` keeps a single row per key in each partial
    buffer, so a heavily rescored invoice never gathers its rows.
    """
    latest = F.max_by(F.struct(*SCORE_COLUMNS), F.struct("scored_at", "score_id"))
    return scores.groupBy("model_version", "invoice_no").agg(
        latest.alias("_row"), F.count(F.lit(1)).alias("rescored"),
    ).select(*[F.col(f"_row.{c}").alias(c) for c in SCORE_COLUMNS], "rescored")


def labelled_scores(scores: DataFrame, model_version: str = "m2011_a") -> DataFrame:
    """Current non-null scores of one model with the credit-note label."""
    one = scores.where(F.col("model_version") == model_version)
    cur = current_scores(one).where(F.col("score").isNotNull())
    return cur.select("invoice_no", "customer_id", "country", "score",
                      is_credit_note("invoice_no").cast("int").alias("label"))


def prediction_table(current: DataFrame, orders: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scores matched to orders on (InvoiceNo, CustomerID, Country).

    A score without a customer matches the ``ANONYMOUS`` order.
    """
    keyed = current.select(
        F.col("invoice_no").alias("InvoiceNo"),
        F.coalesce(F.col("customer_id"), F.lit(ANONYMOUS)).alias("CustomerID"),
        F.col("country").alias("Country"),
        F.col("score").alias("ProbReturn"))
    matched = orders.select("InvoiceNo", "CustomerID", "Country", "IsReturn").join(
        keyed, ["InvoiceNo", "CustomerID", "Country"], "inner")
    return matched.select(
        "InvoiceNo", "CustomerID", "Country",
        F.col("IsReturn").cast("int").alias("TrueReturn"),
        (F.col("ProbReturn") > F.lit(threshold)).cast("int").alias("PredictedReturn"),
        "ProbReturn")


def invoice_months(lines: DataFrame) -> DataFrame:
    """Month (first day) of each invoice's latest non-null invoice time."""
    from tillroll.functions.calendar import month_start
    return (lines.where(F.col("invoice_date").isNotNull())
            .groupBy("invoice_no").agg(F.max("invoice_date").alias("_last"))
            .select("invoice_no", month_start("_last").alias("month")))


def score_coverage(scores: DataFrame, lines: DataFrame) -> DataFrame:
    """Per model: how many line invoices carry a current non-null score, and
    how many scored invoices are unknown, rescored or currently null."""
    # Read twice (count and join): stored once (one Spark job).
    known = materialize(lines.select("invoice_no").distinct().withColumn("_known", F.lit(True)))
    invoices = known.agg(F.count(F.lit(1)).alias("invoices"))
    cur = current_scores(scores).join(known, "invoice_no", "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    per_model = cur.groupBy("model_version").agg(
        F.count_if(is_known & F.col("score").isNotNull()).alias("scored"),
        F.count_if(~is_known).alias("unknown"),
        F.count_if(F.col("rescored") > 1).alias("rescored"),
        F.count_if(F.col("score").isNull()).alias("null_current"),
    )
    return per_model.crossJoin(F.broadcast(invoices)).select(
        "model_version", "invoices", "scored", safe_ratio("scored", "invoices").alias("coverage"),
        "unknown", "rescored", "null_current")
