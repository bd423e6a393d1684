"""Column-level rules for invoice data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder text for a missing or blank product description.
NO_DESCRIPTION = "(No description)"
# Customer id given to lines that carry none.
ANONYMOUS = "ANONYMOUS"

# Null, empty, or only whitespace; (?U) makes \s cover Unicode spaces such as
# the no-break space, like Python's str.strip().
_BLANK_PATTERN = r"(?U)^\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the text is null, empty or only (Unicode) whitespace."""
    c = col(c)
    return c.isNull() | c.rlike(_BLANK_PATTERN)


def strip_float_suffix(c: str | Column) -> Column:
    """Remove one trailing ``.0`` that a float-typed export left on an id."""
    return F.regexp_replace(col(c), r"\.0\z", "")


def customer_key(c: str | Column) -> Column:
    """Normalised customer id: ``.0`` suffix removed, null stays null."""
    return strip_float_suffix(c)


def is_credit_note(invoice_no: str | Column) -> Column:
    """Credit notes (returns) have an upper-case ``C`` prefix; never null."""
    return F.coalesce(col(invoice_no).startswith("C"), F.lit(False))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is zero or either side is null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den, with 0/0 (or x/0) giving 0.0 as classification reports do."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def percent(num: str | Column, den: str | Column) -> Column:
    return safe_ratio(num, den) * F.lit(100.0)
