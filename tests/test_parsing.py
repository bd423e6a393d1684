"""Field parsers at the edges of what they accept."""

import pytest
from pyspark.sql import functions as F

from tillroll.functions import parsing


@pytest.mark.parametrize("parser, text, expected", [
    (parsing.parse_quantity, "5", "5"), (parsing.parse_quantity, "5\n", None), (parsing.parse_quantity, "5.0\n", None),
    (parsing.parse_price, "2.5\n", None), (parsing.parse_customer, "123.0", "123"),
    (parsing.parse_customer, "123\n", None),
    (parsing.parse_invoice_time, "2011-01-02 10:00:59", "2011-01-02 10:00:59"),
    (parsing.parse_invoice_time, "2011-01-02 10:00:60", None), (parsing.parse_invoice_time, "1/2/2011 9:05\n", None),
])
def test_edges(spark, parser, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parser(F.col("t")).cast("string").alias("v")).first()
    assert got.v == expected
