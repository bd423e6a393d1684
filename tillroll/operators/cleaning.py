"""Turning raw invoice lines into the clean line table.

Cleaning keeps every line with a positive unit price and nothing else is
dropped: exact repeats and undated lines stay, because the quality report
showed that the price rule alone explains the rows lost. Missing text and
customers are filled instead of dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    ANONYMOUS, NO_DESCRIPTION, customer_key, is_blank, is_credit_note,
)

# Columns of the clean line table, in order (line_id keeps the load id).
CLEAN_COLUMNS = [
    "line_id", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
    "UnitPrice", "CustomerID", "Country", "IsReturn", "TotalPrice",
]
# The eight raw line fields under their report names.
RAW_FIELD_NAMES = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
    "UnitPrice", "CustomerID", "Country",
]

_RENAMES = {
    "invoice_no": "InvoiceNo", "stock_code": "StockCode", "description": "Description",
    "quantity": "Quantity", "invoice_date": "InvoiceDate", "unit_price": "UnitPrice",
    "customer_id": "CustomerID", "country": "Country",
}


def raw_lines(invoice_lines: DataFrame, keep_line_id: bool = False) -> DataFrame:
    """The eight raw fields under report names, customer ids without ``.0``."""
    cols = [F.col("line_id")] if keep_line_id else []
    for src, dst in _RENAMES.items():
        c = customer_key(src) if src == "customer_id" else F.col(src)
        cols.append(c.alias(dst))
    return invoice_lines.select(*cols)


def has_positive_price(price: str = "unit_price"):
    """Cleaning's only row filter. A null price fails it, because a null
    predicate drops the row; kept as a bare comparison so that the filter
    is pushed down to the Parquet scan."""
    return F.col(price) > 0


def lacks_positive_price(price: str = "unit_price"):
    """Exact complement of :func:`has_positive_price` (also pushable)."""
    return F.col(price).isNull() | (F.col(price) <= 0)


def clean_lines(invoice_lines: DataFrame,
                anonymous: str = "fill",
                placeholder: str = NO_DESCRIPTION,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean typed invoice lines into the ten-column line table plus line_id.

    * drop lines whose unit price is null or not positive;
    * blank or null descriptions become ``placeholder``;
    * customer ids lose one trailing ``.0``; missing ones become ``ANONYMOUS``
      (``anonymous="drop"`` removes them instead);
    * ``IsReturn`` marks credit notes (upper-case ``C`` prefix);
    * ``TotalPrice`` is the signed line value.

    ``keep`` names raw columns (such as ``loaded_at``) to carry along after
    the clean columns.
    """
    kept = invoice_lines.where(has_positive_price("unit_price"))
    customer = customer_key("customer_id")
    if anonymous == "drop":
        kept = kept.where(F.col("customer_id").isNotNull())
    elif anonymous != "fill":
        raise ValueError("anonymous must be 'fill' or 'drop'")
    return kept.select(
        F.col("line_id"),
        F.col("invoice_no").alias("InvoiceNo"),
        F.col("stock_code").alias("StockCode"),
        F.when(is_blank("description"), F.lit(placeholder))
         .otherwise(F.col("description")).alias("Description"),
        F.col("quantity").alias("Quantity"),
        F.col("invoice_date").alias("InvoiceDate"),
        F.col("unit_price").alias("UnitPrice"),
        F.coalesce(customer, F.lit(ANONYMOUS)).alias("CustomerID"),
        F.col("country").alias("Country"),
        is_credit_note("invoice_no").alias("IsReturn"),
        (F.col("quantity") * F.col("unit_price")).alias("TotalPrice"),
        *[F.col(c) for c in keep],
    )


def price_fault(price: str) -> Column:
    """Why a price is not accepted: missing_price, zero_price or negative_price."""
    return (F.when(F.col(price).isNull(), "missing_price")
             .when(F.col(price) == 0, "zero_price")
             .otherwise("negative_price"))


def rejected_price_lines(invoice_lines: DataFrame) -> DataFrame:
    """Exactly the lines :func:`clean_lines` drops, with the reason and kind.

    reason: missing_price / zero_price / negative_price. kind: credit (``C``
    prefix), adjustment (``A`` prefix), stock_adjustment (other negative
    quantity) or sale.
    """
    inv = F.col("invoice_no")
    kind = (F.when(inv.startswith("C"), "credit")
             .when(inv.startswith("A"), "adjustment")
             .when(F.col("quantity") < 0, "stock_adjustment")
             .otherwise("sale"))
    return (invoice_lines.where(lacks_positive_price("unit_price"))
            .select("line_id", "invoice_no", "stock_code", "quantity", "unit_price",
                    "customer_id", price_fault("unit_price").alias("reason"), kind.alias("kind")))
