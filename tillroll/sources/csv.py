"""Headed CSV files: reading raw and clean line files, writing reports.

CSV fields may hold doubled quotes and commas, so reads and writes set the
escape character to ``"``; leading and trailing spaces are kept on write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.columns import customer_key
from tillroll.functions.parsing import (
    ISO_DATE_FORMAT, US_DATE_FORMAT, parse_invoice_time, parse_price, parse_quantity,
)
from tillroll.operators.cleaning import CLEAN_COLUMNS, RAW_FIELD_NAMES

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Texts that spreadsheet and data tools write for a missing value.
DEFAULT_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Fields may hold line breaks, so one task reads a whole file: this keeps files small.
ROWS_PER_FILE = 250_000

_CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true"}


def _text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def _nullify(c: str, tokens: Sequence[str]) -> F.Column:
    return F.when(F.col(c).isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(c))


def parse_time_text(c: F.Column, formats: Sequence[str]) -> F.Column:
    """First format that parses the text; null when none does.

    The two feed layouts are parsed without the session time zone; any other
    format goes through ``try_to_timestamp`` and the session zone.
    """
    known = {ISO_DATE_FORMAT, US_DATE_FORMAT}
    parsed = [parse_invoice_time(c)] if known & set(formats) else []
    parsed += [F.try_to_timestamp(c, F.lit(f)).cast("timestamp_ntz")
               for f in formats if f not in known]
    return F.coalesce(*parsed)


def read_raw_csv(spark: SparkSession, path: str,
                 null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
                 time_formats: Sequence[str] = (ISO_DATE_FORMAT, US_DATE_FORMAT)) -> DataFrame:
    """Read a headed file of the eight raw line fields.

    Everything is read as text. A field that is exactly a null token becomes
    null, in every column; other text keeps every character, except that
    customer ids lose a ``.0`` a float export added. Quantities, prices and
    times follow the rules of delivered feeds; what they do not accept, such as
    a quantity of 2.7, becomes null and the row stays.
    """
    text = (spark.read.options(**_CSV_OPTIONS)
            .schema(_text_schema(RAW_FIELD_NAMES)).csv(path))
    text = text.select(*(_nullify(c, null_tokens).alias(c) for c in RAW_FIELD_NAMES))
    return text.select(
        "InvoiceNo", "StockCode", "Description",
        parse_quantity(F.trim("Quantity")).alias("Quantity"),
        parse_time_text(F.trim("InvoiceDate"), time_formats).alias("InvoiceDate"),
        parse_price(F.trim("UnitPrice")).alias("UnitPrice"),
        customer_key("CustomerID").alias("CustomerID"),
        "Country")


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean line file written by :func:`write_csv`, with its types."""
    schema = ("line_id bigint, InvoiceNo string, StockCode string, Description string, "
              "Quantity bigint, InvoiceDate timestamp_ntz, UnitPrice double, "
              "CustomerID string, Country string, IsReturn boolean, TotalPrice double")
    df = (spark.read.options(**_CSV_OPTIONS).option("timestampNTZFormat", TIMESTAMP_FORMAT)
          .schema(schema).csv(path))
    return df.select(*CLEAN_COLUMNS)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV folder, replacing it.

    ``single_file`` is for small reports only (one writer task); large
    tables keep their partitions and write in parallel, in files of at most
    ``ROWS_PER_FILE`` rows.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .options(**{k: v for k, v in _CSV_OPTIONS.items() if k != "multiLine"})
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
        .csv(path))
