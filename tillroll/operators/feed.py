"""Validating delivered feed rows and splitting them into typed lines and
quarantined rows.

A delivered file may arrive more than once; rows with the same
(feed_file, row_num) are identical copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_blank
from tillroll.functions.parsing import (
    normalize_field, parse_customer, parse_invoice_time, parse_price, parse_quantity,
)
from tillroll.sources.tables import LINE_FIELDS

FEED_KEYS = ["feed_file", "row_num"]

TYPED_COLUMNS = ["feed_file", "row_num", *LINE_FIELDS]

# Fields checked by validation, in the order the quarantine lists them.
CHECKED_FIELDS = ["invoice_no", "stock_code", "quantity", "invoice_date", "unit_price",
                  "customer_id"]


def distinct_rows(feed: DataFrame) -> DataFrame:
    """One row per (feed_file, row_num): redelivered copies collapse."""
    return feed.dropDuplicates(FEED_KEYS)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add typed fields, ``bad_fields`` (null when valid) and ``raw_line``."""
    n = {c: normalize_field(c) for c in LINE_FIELDS}
    qty = parse_quantity(n["quantity"])
    when = parse_invoice_time(n["invoice_date"])
    price = parse_price(n["unit_price"])
    cust = parse_customer(n["customer_id"])
    desc = F.when(n["description"].isNull() | is_blank("description"),
                  F.lit(None).cast("string")).otherwise(F.col("description"))
    failures = [
        F.when(n["invoice_no"].isNull(), F.lit("invoice_no")),
        F.when(n["stock_code"].isNull(), F.lit("stock_code")),
        F.when(qty.isNull(), F.lit("quantity")),
        F.when(n["invoice_date"].isNotNull() & when.isNull(), F.lit("invoice_date")),
        F.when(n["unit_price"].isNotNull() & price.isNull(), F.lit("unit_price")),
        F.when(n["customer_id"].isNotNull() & cust.isNull(), F.lit("customer_id")),
    ]
    bad = F.concat_ws(",", *failures)
    raw_line = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in LINE_FIELDS])
    return feed.select(
        *FEED_KEYS,
        n["invoice_no"].alias("invoice_no"),
        n["stock_code"].alias("stock_code"),
        desc.alias("description"),
        qty.alias("quantity"),
        when.alias("invoice_date"),
        price.alias("unit_price"),
        cust.alias("customer_id"),
        n["country"].alias("country"),
        F.when(bad != "", bad).alias("bad_fields"),
        raw_line.alias("raw_line"),
    )


def valid_feed_lines(feed: DataFrame) -> DataFrame:
    """Typed lines of the valid distinct feed rows."""
    parsed = parse_feed(distinct_rows(feed))
    return parsed.where(F.col("bad_fields").isNull()).select(*TYPED_COLUMNS)


def quarantined_feed_rows(feed: DataFrame) -> DataFrame:
    """Distinct feed rows that fail validation, naming the failing fields."""
    parsed = parse_feed(distinct_rows(feed))
    return parsed.where(F.col("bad_fields").isNotNull()).select(
        *FEED_KEYS, "bad_fields", "raw_line")


def redelivery_report(feed: DataFrame) -> DataFrame:
    """Files in which some row arrived more than once, with copy counts."""
    per_row = feed.groupBy(*FEED_KEYS).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("feed_file").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("_copies").alias("stored_rows"),
                F.count_if(F.col("_copies") > 1).alias("repeated_rows"),
                F.max("_copies").alias("copies"))
            .where(F.col("repeated_rows") > 0))
