"""Invariants that hold for any input."""

from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.operators.cleaning import clean_lines, raw_lines
from tillroll.operators.scores import labelled_scores
from tillroll.sources import tables


def test_rows_lost_in_cleaning_equal_nonpositive_prices(spark, small_dir):
    lines = tables.invoice_lines(spark, small_dir).where(F.col("unit_price").isNotNull())
    metrics = {r.metric: r.value for r in quality.quality_metrics(raw_lines(lines)).collect()}
    assert lines.count() - clean_lines(lines).count() == metrics["unitprice_le0_cnt"]
