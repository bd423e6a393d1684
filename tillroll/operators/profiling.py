"""Column profiles, summary statistics and previews of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tillroll.functions.calendar import epoch_seconds
from tillroll.operators.quantiles import exact_percentiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DESCRIBE_COLUMNS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def profile_columns(df: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per column: position, name, SQL type, non-null, null and
    distinct non-null counts, all from one aggregation over the table."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f.name)).alias(f"_nn{i}"))
        if distinct:
            aggs.append(F.count_distinct(F.col(f.name)).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        rows.append(F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            (F.col(f"_d{i}") if distinct else F.lit(None).cast("bigint")).alias("distinct_values"),
        ))
    return wide.select(F.inline(F.array(*rows)))


def _numeric(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return epoch_seconds(F.col(name).cast("timestamp_ntz")), True
    return F.col(name).cast("double"), False


def describe(df: DataFrame, columns: Sequence[str], label: str = "column_name") -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column.

    Time columns are measured in seconds since 1970-01-01 00:00:00 (zone-less)
    and get a null std. Quartiles are exact and interpolated.
    """
    pairs, time_cols = [], []
    for c in columns:
        expr, is_time = _numeric(df, c)
        pairs.append(F.struct(F.lit(c).alias(label), expr.alias("_value")))
        if is_time:
            time_cols.append(c)
    long = df.select(F.explode(F.array(*pairs)).alias("_p")).select(f"_p.{label}", "_p._value")
    return describe_long(long, label, "_value", time_cols, order=list(columns))


def describe_long(long: DataFrame, label: str, value: str,
                  no_std: Sequence[str] = (), order: Sequence[str] | None = None,
                  store_input: bool = False) -> DataFrame:
    """:func:`describe` over a long ``(label, value)`` table.

    ``store_input`` stores the values once for the quantile passes; leave it
    off when the long table is a projection of a scan or of a stored table.
    """
    stats = long.groupBy(label).agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quart = exact_percentiles(long, value, QUARTILES, by=[label],
                              store_input=store_input).drop("n")
    out = stats.join(quart, label, "left")
    std = F.col("std")
    if no_std:
        std = F.when(F.col(label).isin(*no_std), F.lit(None).cast("double")).otherwise(std)
    out = out.select(label, "count", "mean", std.alias("std"), "min", "p25", "p50", "p75", "max")
    if order:
        pos = F.array_position(F.array(*[F.lit(x) for x in order]), F.col(label))
        out = out.orderBy(pos)
    return out


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ("line_id",)) -> DataFrame:
    """The first ``n`` rows by ``order_by`` with their 1-based position.

    Spark tables have no file order, so a preview needs an explicit order;
    ``limit`` after ``orderBy`` plans a top-k, not a full sort.
    """
    order = [F.col(c) for c in order_by]
    top = df.orderBy(*order).limit(n)
    # The window sees at most n rows.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)
