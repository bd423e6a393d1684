"""Dropping lines that many documents share, with Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import ASCII_CAPITALS, ASCII_SMALL, WHITE_SPACE, pack, unpack
from tillroll.session import materialize
from tillroll.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with small ASCII letters."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ASCII_CAPITALS, ASCII_SMALL)


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line long enough to count: document, position and a
    128-bit hash of the line's key."""
    keys = F.transform(F.split(F.coalesce("text", F.lit("")), "\n", -1), line_key)
    marked = F.transform(keys, lambda key, at: F.when(
        F.char_length(key) >= min_chars,
        F.struct(at.alias("at"), F.xxhash64(key).alias("k1"),
                 F.xxhash64(key, F.lit(1)).alias("k2"))))
    return (docs.where("id is not null").select("id", F.explode(F.array_compact(marked)).alias("line"))
            .select("id", "line.*"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                      min_docs: int = MIN_DOCS) -> DataFrame:
    """Remove from ``text`` every line found in at least ``min_docs`` documents,
    except in the document with the largest ``doc_id`` that holds it.

    Lines match when they are equal without outer white space and ASCII case;
    those with fewer than ``min_chars`` characters always stay. The other lines
    stay in order. All columns stay; ``n_lines`` (before dropping) and
    ``n_dropped`` are added and replace columns of these names. A null text is
    one empty line. Rows that repeat a ``doc_id`` are the same document. Rows
    without a ``doc_id`` keep all their lines and count for no other row.

    The occurrences of lines are stored once and carry hashes instead of text,
    so the text itself is shuffled only once, to meet the positions to drop.
    """
    packed = pack(docs)
    lines = materialize(_keyed_lines(packed, min_chars))
    shared = (lines.groupBy("k1", "k2")
              .agg(F.count_distinct("id").alias("docs"), F.max("id").alias("last"))
              .where(F.col("docs") >= min_docs).drop("docs"))
    dropped = (lines.join(shared, ["k1", "k2"]).where("id <> last")
               .groupBy("id").agg(F.collect_set("at").alias("dropped")))
    # The split stays below the join, so that the positions look lines up in a
    # finished array.
    whole = packed.select("id", "rest", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    joined = whole.join(dropped, "id", "left").select(
        "id", "rest",
        F.when(F.col("dropped").isNull(), F.array_join("lines", "\n"))
        .otherwise(F.array_join(F.transform(kept, lambda at: F.col("lines")[at]), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
    return unpack(joined, docs, ["n_lines", "n_dropped"])


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2("text", 256).alias("kept_sha256"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the lines they share, in the columns they came with.

    ``n_chars``, where there is one, is counted again.
    """
    kept = drop_shared_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) \
        if "n_chars" in docs.columns else kept
