"""Ranks over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def number_rows(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in the given order, which should leave no ties.

    Rows are dealt into ranges of the order with sampled edges and numbered inside
    them; a summary with one row per range adds what comes before. No task sees more
    than a range. Stores the rows once.
    """
    ranged = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # As many rows as there are shuffle partitions.
    return (ranged.withColumn(name, place).join(F.broadcast(starts), "_range")
            .withColumn(name, F.col(name) + F.col("_start")).drop("_range", "_start"))
