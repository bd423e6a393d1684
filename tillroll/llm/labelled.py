"""Bounded samples of labelled texts, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_SHARE = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five, chosen by a
    checksum of its id, so every run and every table agrees. A null id counts
    as an empty one."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % HELD_OUT_SHARE == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    per_class: int) -> list[tuple[str, int]]:
    """Whole texts and labels (0 or 1) of at most ``per_class`` documents of each
    class, none of them held out.

    The sample is a fixed choice by hash of the ids. Ids labelled both ways,
    null labels and null texts are left out; a text that repeats an id counts
    once.
    """
    known = (labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min(label).cast("int").alias("low"),
                                    F.max(label).cast("int").alias("high"))
             .where("low = high"))
    chosen = None
    for value in (0, 1):
        part = (known.where(F.col("low") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
                .select(F.col("doc_id").alias("chosen_id"), F.col("low").alias("chosen_label")))
        chosen = part if chosen is None else chosen.union(part)
    # At most two times per_class rows, so sending them to every scan task is safe.
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
            .select("doc_id", "text", "chosen_label").collect())
    texts = {row.doc_id: (row.text, row.chosen_label)
             for row in sorted(rows, key=lambda row: (row.doc_id, row.text))}
    return list(texts.values())
