"""Mixing sources to target weights by entropy balancing.

The mix gives every document a rate, how often it is taken on average. Among all
rates that meet each source's word target, entropy balancing picks those closest
to one in relative entropy over words. They have the form exp(dual value of the
source), and the dual values minimise a convex function with one term a source,

    words of the source * exp(value) - target of the source * value,

which Newton steps solve. The sums over documents in gradient and curvature are
the source's words times exp(value), so one aggregation of the documents serves
all steps, and the sources take their steps in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialize
from tillroll.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
NEWTON_STEPS = 60
# Documents rounded together; sources with more are split by hash.
ROUND_TOGETHER = 20_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words, target and rate of each ``source`` of ``sized`` (source, size).

    Sources in code point order, a null source last, take the ``weights`` in
    turn and share all words by them. No target exceeds ``max_repeats`` times
    its source's words; the others share the excess by weight. Only the table
    of sources, one row each, is ordered as a whole.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("source_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[turn % len(weights)]
    weighted = totals.withColumn("weight", weight).withColumn(
        "most", F.col("source_size") * F.lit(float(max_repeats)))
    # The sources that reach their limit first, as the shares rise, come first.
    # Level: what one unit of weight gets when all before this row are full.
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = (rising.rowsBetween(Window.unboundedPreceding, -1),
                     rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    whole = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    # The level rises from row to row while sources fill up and falls after, so
    # the highest one is where no source is above its limit.
    levelled = weighted.withColumn("level", level)
    target = F.least("most", F.max("level").over(whole) * F.col("weight"))
    # Newton step: gradient / curvature = 1 - target / (words * exp(value)).
    share = F.col("target") / F.col("source_size")
    value = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0),
                        lambda v, _: v - 1 + share * F.exp(-v))
    return (levelled.withColumn("target", target)
            .withColumn("rate", F.when(F.col("target") > 0, F.exp(value)).otherwise(0.0))
            .select("source", "source_size", "source_docs", "target", "rate"))


def _round_group(docs: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the documents of one group. The largest go first, and
    what rounding adds or takes away is made good by the smaller ones after."""
    docs = docs.sort_values(["size", "doc_id", "text_hash"], ascending=[False, True, True], ignore_index=True)
    copies, owed = [], 0.0
    for size, rate, most in zip(docs["size"].tolist(), docs["rate"].tolist(), docs["most"].tolist()):
        owed += size * rate
        n = min(most, max(0, int(owed / size + 0.5))) if size else 0
        owed -= n * size
        copies.append(n)
    return docs.assign(copies=copies)


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often to take each document so that sources meet their targets.

    Reads ``doc_id``, ``source`` and ``text``; returns ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``copies`` (0 to
    ``max_repeats``), ``taken`` (copies times size) and ``text_hash``, one row
    per row of ``docs``. Documents without words are taken no times. The same
    input always gives the same mix.

    Text is read once, to count words; everything after handles small rows.
    Rounding works on groups of about 20,000 documents of one source, so a
    source with a third of all documents is spread over many tasks.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64("text").alias("text_hash")))
    sources = source_targets(sized, weights, max_repeats)
    rated = (sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
             .drop(sources["source"])
             .withColumn("most", F.lit(max_repeats))
             .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"),
                                        F.ceil(F.col("source_docs") / ROUND_TOGETHER)).cast("int")))
    rounded = rated.groupBy("source", "part").applyInPandas(
        _round_group, rated.schema.simpleString()[7:-1].replace(":", " ") + ", copies int")
    return rounded.select("doc_id", "source", "size", "source_size", "target", "copies",
                          (F.col("copies") * F.col("size")).alias("taken"), "text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's part in the mix of all sources."""
    return mix_documents(read_table(spark, data_dir, "documents")).drop("text_hash")


def mixed_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``, the times to repeat each.

    Rows that agree in id and text are one document and stay once.
    """
    taken = (mix_documents(docs).groupBy(F.col("doc_id").alias("taken_id"), F.col("text_hash").alias("taken_hash"))
             .agg(F.max("copies").alias("copies")).where("copies > 0"))
    kept = [c for c in docs.columns if c != "copies"]
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("doc"), "doc_id",
                        F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("taken_id")) & (F.col("text_hash") == F.col("taken_hash"))
    return keyed.dropDuplicates(["doc_id", "text_hash"]).join(taken, same).select("doc.*", "copies")
