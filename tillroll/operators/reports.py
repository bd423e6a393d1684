"""Operational reports over raw invoice lines: late arrivals, exact
duplicates, catalogue text variants, multi-country customers,
service-code lines and reasons of returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_of, hours_between
from tillroll.functions.columns import customer_key, is_blank
from tillroll.operators.cleaning import lacks_positive_price, price_fault


def late_arrivals(lines: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per landing day: lines landed, undated, late, the largest lag in hours
    and the distinct invoice days of the late lines."""
    lag = hours_between("invoice_date", "loaded_at")
    late = F.coalesce(lag > late_after_hours, F.lit(False))
    return lines.groupBy(day_of("loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(F.col("invoice_date").isNull()).alias("undated"),
        F.count_if(late).alias("late"),
        F.max(lag).alias("max_lag_hours"),
        F.count_distinct(F.when(late, day_of("invoice_date"))).alias("late_invoice_days"),
    )


def duplicate_lines(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Groups of lines equal in every column but the id (nulls equal).

    Equal lines are brought together before they are counted: most lines have no
    repeat, so counting them where they are read would only fill the memory.
    """
    keys = [c for c in lines.columns if c != id_col]
    groups = lines.repartition(*keys).groupBy(*keys).agg(
        F.min(id_col).alias("first_line_id"),
        F.count(F.lit(1)).alias("copies"),
    ).where(F.col("copies") >= 2)
    return groups.select(
        "first_line_id", "copies", "invoice_no", "stock_code", "quantity",
        ((F.col("copies") - 1) * F.col("quantity") * F.col("unit_price")).alias("extra_value"),
    )


def _dominant(counts: DataFrame, key: str, value: str, n: str) -> DataFrame:
    """Per key: number of values, total count and the value with the largest
    count (ties: smallest value in code-point order) with that count."""
    best = F.min(F.struct(F.negative(F.col(n)).alias("neg"), F.col(value).alias("v")))
    return counts.groupBy(key).agg(
        F.count(F.lit(1)).alias("_values"),
        F.sum(n).alias("_total"),
        best.alias("_best"),
    )


def description_variants(lines: DataFrame) -> DataFrame:
    """Stock codes sold under two or more exact description texts."""
    described = lines.where(~is_blank("description"))
    counts = described.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("_n"))
    agg = _dominant(counts, "stock_code", "description", "_n").where(F.col("_values") >= 2)
    return agg.select(
        "stock_code",
        F.col("_values").alias("variants"),
        F.col("_total").alias("lines"),
        F.col("_best.v").alias("main_description"),
        (-F.col("_best.neg") / F.col("_total")).alias("main_share"),
    )


def multi_country_customers(lines: DataFrame) -> DataFrame:
    """Customers buying under two or more country texts, with the main one."""
    named = lines.where(F.col("customer_id").isNotNull()).select(
        customer_key("customer_id").alias("customer_id"), "country")
    counts = named.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("_n"))
    agg = _dominant(counts, "customer_id", "country", "_n").where(F.col("_values") >= 2)
    return agg.select(
        "customer_id",
        F.col("_values").alias("countries"),
        F.col("_best.v").alias("main_country"),
        (F.col("_total") + F.col("_best.neg")).alias("other_lines"),
    )


def service_code_lines(lines: DataFrame) -> DataFrame:
    """Summary of non-product lines (codes not starting with a digit)."""
    service = lines.where(F.col("stock_code").rlike("^[^0-9]"))
    value = F.col("quantity") * F.col("unit_price")
    return service.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(customer_key("customer_id")).alias("customers"),
        F.sum(value).alias("net_value"),
        F.count_if(F.col("unit_price") <= 0).alias("priced_le0"),
    )


def return_reasons(lines: DataFrame) -> DataFrame:
    """Return lines per month, kind of credit note and kind of price.

    Counts every line with a credit (``C`` or ``c``) or adjustment (``A``) number
    or a negative quantity, accepted price or not. ``share`` is a row's part of
    all return lines of its month; undated lines form a month of their own.
    Only the monthly counts are shuffled.
    """
    number = F.col("invoice_no")
    note = (F.when(number.startswith("C"), "credit")
             .when(number.startswith("c"), "lower_case_credit")
             .when(number.startswith("A"), "adjustment")
             .when(F.col("quantity") < 0, "stock_adjustment"))
    price = F.when(lacks_positive_price("unit_price"), price_fault("unit_price")).otherwise("accepted")
    counts = (lines.select(F.trunc(day_of("invoice_date"), "month").alias("month"), note.alias("note_kind"),
                           price.alias("price_kind"), F.col("quantity").cast("long").alias("quantity"))
              .where("note_kind is not null").groupBy("month", "note_kind", "price_kind")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("month")))
