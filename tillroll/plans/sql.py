"""Shared pieces of the DuckDB reference SQL that tests run against the same
Parquet tables (registered as views under their table names)."""

# Null or only Unicode whitespace (the White_Space property, as RE2 classes).
BLANK_RE = r"'^[\t\n\x{0B}\f\r\x{85}\p{Z}]*$'"

CLEAN_CTE = f"""
clean AS (
  SELECT line_id, invoice_no AS InvoiceNo, stock_code AS StockCode,
         CASE WHEN description IS NULL OR regexp_matches(description, {BLANK_RE})
              THEN '(No description)' ELSE description END AS Description,
         quantity AS Quantity, invoice_date AS InvoiceDate, unit_price AS UnitPrice,
         COALESCE(regexp_replace(customer_id, '\\.0$', ''), 'ANONYMOUS') AS CustomerID,
         country AS Country, starts_with(invoice_no, 'C') AS IsReturn,
         quantity * unit_price AS TotalPrice
  FROM invoice_lines WHERE unit_price > 0)"""

CURRENT_SCORES_CTE = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version, invoice_no
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM return_scores) WHERE rn = 1),
scored AS (
  SELECT invoice_no, customer_id, country, score,
         CASE WHEN starts_with(invoice_no, 'C') THEN 1 ELSE 0 END AS label
  FROM cur WHERE model_version = 'm2011_a' AND score IS NOT NULL)"""


def with_clean(body: str) -> str:
    return f"WITH {CLEAN_CTE}\n{body}"


def with_scores(body: str) -> str:
    return f"WITH {CURRENT_SCORES_CTE}\n{body}"
