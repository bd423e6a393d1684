"""Parsing text fields of delivered CSV rows into typed values.

Each parser returns null for text it does not accept; the matching
``*_ok`` test tells a null input apart from unparseable text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import col

# Tokens that mean "no value" in delivered files.
NULL_TOKENS = ("", "NA", "N/A")

# ``\\z`` is the very end; ``$`` would also match before a final line break.
QUANTITY_PATTERN = r"^-?[0-9]+(\.0)?\z"
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
CUSTOMER_PATTERN = r"^[0-9]+(\.0)?\z"
# Month/day/year with optional zero padding, or ISO with seconds.
US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
US_DATE_FORMAT = "M/d/yyyy H:mm"
ISO_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def normalize_field(c: str | Column) -> Column:
    """Trim spaces; empty text and the null tokens become null."""
    t = F.trim(col(c))
    return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def parse_quantity(text: Column) -> Column:
    """Whole units with an optional ``.0`` suffix -> bigint, else null."""
    digits = F.regexp_replace(text, r"\.0\z", "")
    return F.when(text.rlike(QUANTITY_PATTERN), digits.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """Decimal with a point (no thousands separators) -> double, else null."""
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("double"))


def parse_customer(text: Column) -> Column:
    """Digits with an optional ``.0`` suffix -> the digits, else null."""
    return F.when(text.rlike(CUSTOMER_PATTERN), F.regexp_replace(text, r"\.0\z", ""))


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def parse_invoice_time(text: Column) -> Column:
    """``M/D/YYYY H:MM`` or ``YYYY-MM-DD HH:MM:SS`` -> timestamp_ntz.

    The fields are taken apart with the layout's pattern and assembled with
    ``try_make_timestamp_ntz``, so parsing never depends on the session time
    zone; impossible dates (such as 2/30/2011) and any other layout give null.
    """
    us = F.try_make_timestamp_ntz(
        _part(text, US_DATE_PATTERN, 3), _part(text, US_DATE_PATTERN, 1),
        _part(text, US_DATE_PATTERN, 2), _part(text, US_DATE_PATTERN, 4),
        _part(text, US_DATE_PATTERN, 5), F.lit(0))
    iso = F.try_make_timestamp_ntz(
        _part(text, ISO_DATE_PATTERN, 1), _part(text, ISO_DATE_PATTERN, 2),
        _part(text, ISO_DATE_PATTERN, 3), _part(text, ISO_DATE_PATTERN, 4),
        _part(text, ISO_DATE_PATTERN, 5), _part(text, ISO_DATE_PATTERN, 6))
    return (F.when(text.rlike(US_DATE_PATTERN), us)
             .when(text.rlike(ISO_DATE_PATTERN), iso))
