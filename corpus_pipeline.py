"""From raw documents to a training mix, one stored stage after the other.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame. Its
result is written before the next stage reads it, so a lost executor costs at
most the work of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontaminate, lines, mixing, near_duplicates, quality
from tillroll.session import materialize
from tillroll.sources.tables import read_table

STAGES = [
    ("quality classifier", quality.keep_good),
    ("line dedup", lines.without_shared_lines),
    ("near-duplicate removal", near_duplicates.without_near_duplicates),
    ("benchmark decontamination", decontaminate.without_benchmark),
    ("source mixing", mixing.mixed_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the documents of the mix with
    the number of copies to take of each."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
