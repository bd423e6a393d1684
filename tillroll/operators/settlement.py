"""Charging returned units back to the sales they came from.

Within a customer and product, sales pile units up in time order and each return
takes units from the top of the pile. Nothing has to be paired up for that: with the
height of the pile after every line, a sale's units are those between the height
before and after it, and of these the ones above the lowest height of any later time
have been returned. Heights are running sums that never fall below zero, lowest
heights running minima. Both are computed inside time buckets, with one summary row
per customer, product and bucket carrying them across, so that a wholesale customer's
best seller doesn't sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import epoch_seconds
from tillroll.functions.columns import ANONYMOUS
from tillroll.session import materialize

PAIR = ["CustomerID", "StockCode"]


def _earlier(*order: str | F.Column, within: list[str], last: int = -1) -> Window:
    return Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)


def _heights(moves: DataFrame) -> DataFrame:
    """Add ``height``, the pile after each line, and ``uncovered``, the units of a
    return that found the pile empty."""
    bucket, order = [*PAIR, "bucket"], ["InvoiceDate", "is_return", "line_id"]
    summed = moves.withColumn("sum", F.sum("units").over(_earlier(*order, within=bucket, last=0)))
    before = (summed.groupBy(*bucket).agg(F.sum("units").alias("total"), F.min("sum").alias("low"))
              .withColumn("start", F.coalesce(F.sum("total").over(_earlier("bucket", within=PAIR)), F.lit(0)))
              .withColumn("lowest", F.least(F.lit(0), F.min(F.col("start") + F.col("low")).over(
                  _earlier("bucket", within=PAIR))))
              .select(*bucket, "start", "lowest"))
    joined = summed.join(before, bucket).withColumn("sum", F.col("start") + F.col("sum"))
    # The running sum falls below its lowest earlier value by what no sale covers.
    lowest = F.least("lowest", F.min("sum").over(_earlier(*order, within=bucket)))
    return (joined.withColumn("lowest", lowest)
            .withColumn("uncovered", F.greatest(F.lit(0), F.col("lowest") - F.col("sum")))
            .withColumn("height", F.greatest(F.lit(0), F.col("sum") - F.col("lowest")))
            .drop("sum", "start", "lowest"))


def settle_returned_units(clean: DataFrame, bucket_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Charge returned units to the latest earlier sales with units left.

    Reads dated lines of named customers: sales with a positive and returns with a
    negative quantity. Returns settle in order of time and ``line_id``; a return reaches
    sales of the same instant, and of equally late sales the one with the larger
    ``line_id`` gives first. Gives two tables: every sale line with its
    ``ReturnedUnits`` and ``KeptValue``, and the return lines with ``UncoveredUnits``
    that found no sale. Stores the lines with their heights once.
    """
    amount = F.col("Quantity")
    moves = clean.where(
        F.col("InvoiceDate").isNotNull() & (F.col("CustomerID") != ANONYMOUS)
        & F.when(F.col("IsReturn"), amount < 0).otherwise(amount > 0)
    ).select("line_id", "InvoiceNo", *PAIR, "InvoiceDate", "UnitPrice", amount.alias("units"),
             F.col("IsReturn").alias("is_return"),
             F.floor(epoch_seconds("InvoiceDate") / F.lit(bucket_days * 86400.0)).alias("bucket"))
    piled = materialize(_heights(moves))

    bucket = [*PAIR, "bucket"]
    later = (piled.groupBy(*bucket).agg(F.min("height").alias("low"))
             .withColumn("later", F.min("low").over(_earlier(F.desc("bucket"), within=PAIR)))
             .select(*bucket, "later"))
    newest_first = _earlier(F.desc("InvoiceDate"), F.desc("is_return"), F.desc("line_id"), within=bucket)
    sales = (piled.withColumn("low", F.min("height").over(newest_first)).where(~F.col("is_return"))
             .join(later, bucket))
    # Null minima (nothing happened later) are skipped by least().
    returned = F.least("units", F.col("height") - F.least("height", "low", "later"))
    settled = sales.select(
        "line_id", "InvoiceNo", *PAIR, F.col("units").alias("Quantity"), returned.alias("ReturnedUnits"),
        ((F.col("units") - returned) * F.col("UnitPrice")).alias("KeptValue"))
    uncovered = piled.where(F.col("uncovered") > 0).select(
        "line_id", "InvoiceNo", *PAIR, "InvoiceDate", (-F.col("units")).alias("ReturnedUnits"),
        F.col("uncovered").alias("UncoveredUnits"))
    return settled, uncovered
