"""Exact, interpolated percentiles without gathering a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. For continuous values over a large table that buffer
grows with the data, so this module selects order statistics in three
distributed passes instead:

1. ``percentile_approx`` brackets each wanted rank between two values;
2. one count pass finds how many values fall below the lower bracket, and
   checks the brackets (falling back to the group's min/max if an estimate
   missed, so the answer is always exact);
3. only the values inside the brackets are grouped by value and ranked with
   a window. Grouping by value first means heavy ties cannot pile up rows.

Quantiles interpolate linearly at position ``q * (n - 1)`` like NumPy's
default, pandas' ``quantile`` and Spark's ``percentile``.

The input values and the small bracket tables are each read several times,
so they are checkpointed once (the function runs Spark jobs); otherwise
every read would recompute the input's whole plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

_V = "_qv"


def exact_percentiles(df: DataFrame, value: str, probs: Mapping[str, float],
                      by: Sequence[str] = (), accuracy: int = 10000,
                      store_input: bool = True) -> DataFrame:
    """One row per group of ``by`` with one column per entry of ``probs``.

    Null values are ignored; a group without values gets no row (join to the
    group list if nulls are wanted). Output columns: ``*by, n, *probs``.

    ``store_input`` keeps one copy of the values for the three passes; turn
    it off when ``df`` is already stored or is a plain scan, which is cheaper
    to read again than to copy.
    """
    by = list(by)
    names = list(probs)
    qs = [float(probs[k]) for k in names]
    for q in qs:
        if not 0.0 <= q <= 1.0:
            raise ValueError("percentiles must lie in [0, 1]")
    eps = 3.0 / accuracy
    vals = df.select(*by, F.col(value).cast("double").alias(_V)).where(F.col(_V).isNotNull())
    if store_input:
        vals = materialize(vals)

    bracket_probs = []
    for q in qs:
        bracket_probs += [max(q - eps, 0.0), min(q + eps, 1.0)]
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(_V).alias("_min"),
        F.max(_V).alias("_max"),
        F.percentile_approx(_V, bracket_probs, accuracy).alias("_br"),
    )
    # Wanted 0-based ranks below and above each interpolation position.
    rank_cols = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("n") - 1)
        rank_cols += [
            F.floor(pos).alias(f"_klo{i}"),
            F.ceil(pos).alias(f"_khi{i}"),
            (pos - F.floor(pos)).alias(f"_frac{i}"),
            F.col("_br")[2 * i].alias(f"_lo{i}"),
            F.col("_br")[2 * i + 1].alias(f"_hi{i}"),
        ]
    stats = materialize(stats.select(*by, "n", "_min", "_max", *rank_cols))

    joined = vals.join(stats, by, "inner") if by else vals.crossJoin(F.broadcast(stats))
    # Pass 2: check the brackets.
    checks = []
    for i in range(len(qs)):
        checks += [
            F.count_if(F.col(_V) < F.col(f"_lo{i}")).alias(f"_below{i}"),
            F.count_if(F.col(_V) <= F.col(f"_hi{i}")).alias(f"_upto{i}"),
        ]
    counted = joined.groupBy(*by).agg(*checks)
    stats = stats.join(counted, by, "inner") if by else stats.crossJoin(counted)
    fixed = [F.col(c) for c in by] + [F.col("n")]
    for i in range(len(qs)):
        lo_ok = F.col(f"_below{i}") <= F.col(f"_klo{i}")
        hi_ok = F.col(f"_upto{i}") > F.col(f"_khi{i}")
        fixed += [
            F.when(lo_ok, F.col(f"_lo{i}")).otherwise(F.col("_min")).alias(f"_lo{i}"),
            F.when(hi_ok, F.col(f"_hi{i}")).otherwise(F.col("_max")).alias(f"_hi{i}"),
            F.when(lo_ok, F.col(f"_below{i}")).otherwise(F.lit(0)).alias(f"_below{i}"),
            F.col(f"_klo{i}"), F.col(f"_khi{i}"), F.col(f"_frac{i}"),
        ]
    bounds = materialize(stats.select(*fixed))

    # Pass 3: rank the distinct values inside each bracket.
    per_q = []
    for i in range(len(qs)):
        per_q.append(F.struct(
            F.lit(i).alias("qi"), F.col(f"_lo{i}").alias("lo"), F.col(f"_hi{i}").alias("hi"),
            F.col(f"_below{i}").alias("below"), F.col(f"_klo{i}").alias("klo"),
            F.col(f"_khi{i}").alias("khi"), F.col(f"_frac{i}").alias("frac")))
    long_bounds = bounds.select(*by, F.explode(F.array(*per_q)).alias("b")).select(*by, "b.*")
    cand = (vals.join(long_bounds, by, "inner") if by
            else vals.crossJoin(F.broadcast(long_bounds)))
    cand = (cand.where((F.col(_V) >= F.col("lo")) & (F.col(_V) <= F.col("hi")))
            .groupBy(*by, "qi", "below", "klo", "khi", "frac", _V)
            .agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy(*by, "qi").orderBy(_V)
    cand = cand.withColumn("_end", F.col("below") + F.sum("cnt").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    cand = cand.withColumn("_start", F.col("_end") - F.col("cnt"))
    # A value covers 0-based ranks [_start, _end).
    covers_lo = (F.col("_start") <= F.col("klo")) & (F.col("klo") < F.col("_end"))
    covers_hi = (F.col("_start") <= F.col("khi")) & (F.col("khi") < F.col("_end"))
    picked = cand.groupBy(*by, "qi").agg(
        F.max(F.when(covers_lo, F.col(_V))).alias("vlo"),
        F.max(F.when(covers_hi, F.col(_V))).alias("vhi"),
        F.first("frac").alias("frac"),
    ).select(*by, "qi", (F.col("vlo") + (F.col("vhi") - F.col("vlo")) * F.col("frac")).alias("val"))
    out = picked.groupBy(*by).agg(*[
        F.max(F.when(F.col("qi") == i, F.col("val"))).alias(name) for i, name in enumerate(names)])
    counts = bounds.select(*by, "n")
    return counts.join(out, by, "left") if by else counts.crossJoin(out)


def exact_median(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    return exact_percentiles(df, value, {"median": 0.5}, by)
