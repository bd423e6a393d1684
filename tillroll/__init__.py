"""tillroll: retail invoice analytics and return prediction on Apache Spark.

The package turns raw invoice lines into clean lines, data-quality reports,
order-level features with per-customer history, a boosted-tree return
classifier and its evaluation tables, plus sales, return and customer
reports. Everything is a lazy DataFrame transformation; jobs that need a
session and input folder live in :mod:`tillroll.plans`.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
