"""Jobs that link returns to the sales they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import labels, settlement
from tillroll.plans.io import write_table
from tillroll.plans.lines import clean_lines_of
from tillroll.plans.sql import with_clean
from tillroll.session import job_dir


def return_within_30d_label(spark: SparkSession, data_dir: str, horizon_days: int = 30
                            ) -> DataFrame:
    """Label sale orders by a return of one of their products within 30 days."""
    return labels.return_within_horizon(clean_lines_of(spark, data_dir), horizon_days)


def linked_return_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each returned line linked to the latest earlier sale, with the gap."""
    return labels.linked_return_gaps(clean_lines_of(spark, data_dir))


def return_window_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, returns coming back within 30 days of the matching sale."""
    clean = clean_lines_of(spark, data_dir)
    return labels.return_window_compliance(labels.linked_return_gaps(clean), clean)


def settle_returned_units(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What finally stayed sold of every sale line of named customers.

    Writes ``settled_sales`` and ``uncovered_returns`` (returned units without a
    sale) into ``out_dir``, by default a new folder, and returns the first.
    """
    out_dir = out_dir or job_dir(spark, "settled_returns")
    settled, uncovered = settlement.settle_returned_units(clean_lines_of(spark, data_dir))
    write_table(uncovered, f"{out_dir}/uncovered_returns")
    write_table(settled, f"{out_dir}/settled_sales")
    return spark.read.parquet(f"{out_dir}/settled_sales")


RETURN_WITHIN_30D_LABEL_SQL = with_clean("""
, o AS (SELECT InvoiceNo, CustomerID, Country, MAX(InvoiceDate) AS InvoiceDate,
               bool_or(IsReturn) AS ret FROM clean GROUP BY 1, 2, 3),
so AS (SELECT * FROM o WHERE NOT ret AND CustomerID <> 'ANONYMOUS' AND InvoiceDate IS NOT NULL),
hit AS (
  SELECT DISTINCT so.InvoiceNo, so.CustomerID, so.Country
  FROM so JOIN clean s ON s.InvoiceNo = so.InvoiceNo AND s.CustomerID = so.CustomerID
                       AND s.Country = so.Country
  JOIN clean r ON r.IsReturn AND r.CustomerID = so.CustomerID AND r.StockCode = s.StockCode
              AND r.InvoiceDate > so.InvoiceDate
              AND r.InvoiceDate <= so.InvoiceDate + INTERVAL 30 DAY)
SELECT so.InvoiceNo, so.CustomerID, so.Country, so.InvoiceDate,
       CASE WHEN hit.InvoiceNo IS NULL THEN 0 ELSE 1 END AS returned,
       so.InvoiceDate + INTERVAL 30 DAY > (SELECT MAX(InvoiceDate) FROM clean) AS censored
FROM so LEFT JOIN hit USING (InvoiceNo, CustomerID, Country)""")

_GAPS_CTES = """
, r AS (SELECT * FROM clean WHERE IsReturn AND CustomerID <> 'ANONYMOUS' AND InvoiceDate IS NOT NULL),
m AS (
  SELECT r.line_id, s.InvoiceNo AS sale_invoice, s.InvoiceDate AS sale_time,
         row_number() OVER (PARTITION BY r.line_id ORDER BY s.InvoiceDate DESC, s.InvoiceNo) AS rk
  FROM r JOIN clean s ON NOT s.IsReturn AND s.CustomerID = r.CustomerID
                      AND s.StockCode = r.StockCode AND s.InvoiceDate <= r.InvoiceDate)"""

_GAPS_SELECT = """
SELECT r.line_id, r.InvoiceNo, r.CustomerID, r.StockCode, m.sale_invoice,
       date_sub('microsecond', m.sale_time, r.InvoiceDate) / 8.64e10 AS gap_days,
       COALESCE(date_sub('microsecond', m.sale_time, r.InvoiceDate) / 8.64e10 <= 30, false) AS within_30d
FROM r LEFT JOIN (SELECT * FROM m WHERE rk = 1) m USING (line_id)"""

LINKED_RETURN_GAPS_SQL = with_clean(_GAPS_CTES + _GAPS_SELECT)

RETURN_WINDOW_COMPLIANCE_SQL = with_clean(_GAPS_CTES + ", gaps AS (" + _GAPS_SELECT + """)
SELECT CAST(date_trunc('month', c.InvoiceDate) AS DATE) AS month, COUNT(*) AS return_lines,
       COUNT(sale_invoice) AS matched, count_if(within_30d) AS within_30d,
       CASE WHEN COUNT(sale_invoice) = 0 THEN NULL
            ELSE count_if(within_30d) / COUNT(sale_invoice) END AS within_share,
       quantile_cont(gap_days, 0.5) AS median_gap_days
FROM gaps JOIN clean c USING (line_id) GROUP BY 1""")

# The pile of unreturned units per customer and product, with plain windows.
SETTLE_RETURNED_UNITS_SQL = with_clean("""
, m AS (SELECT *, SUM(Quantity) OVER w AS s FROM clean
        WHERE InvoiceDate IS NOT NULL AND CustomerID <> 'ANONYMOUS'
          AND ((IsReturn AND Quantity < 0) OR (NOT IsReturn AND Quantity > 0))
        WINDOW w AS (PARTITION BY CustomerID, StockCode ORDER BY InvoiceDate, IsReturn, line_id
                     ROWS UNBOUNDED PRECEDING)),
h AS (SELECT *, s - LEAST(0, MIN(s) OVER (PARTITION BY CustomerID, StockCode ORDER BY InvoiceDate, IsReturn, line_id
                                          ROWS UNBOUNDED PRECEDING)) AS height FROM m),
l AS (SELECT *, MIN(height) OVER (PARTITION BY CustomerID, StockCode ORDER BY InvoiceDate, IsReturn, line_id
                                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS low FROM h)
SELECT line_id, InvoiceNo, CustomerID, StockCode, Quantity,
       CAST(LEAST(Quantity, height - low) AS BIGINT) AS ReturnedUnits,
       (Quantity - LEAST(Quantity, height - low)) * UnitPrice AS KeptValue
FROM l WHERE NOT IsReturn""")
