"""Phrases whose words stand together more often than chance, by set-oriented mining.

All occurrences of phrases of one length form a relation sorted by position. Joined
with itself on adjacent positions it gives the occurrences of the next length, which
are grouped and counted; only those of frequent groups stay for the next join. The
relation is stored after every length, in blocks of documents of one language, so
that positions are joined inside a block and only group keys and counts move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tillroll.llm import tally
from tillroll.llm.words import WordHasher, mix, text_buffer
from tillroll.session import delete_path, materialize
from tillroll.sources.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
PHRASES = 2000
# Words that a block collects before it is closed.
BLOCK_WORDS = 1 << 19
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
# Dealings of a language's phrases before the last ranking.
DEALS = 64
_IS_END = np.zeros(256, bool)
_IS_END[list(PIECE_ENDS)] = True
_PAIR = np.uint64(0x9FB21C651E98DF25)
_RELATION = pa.schema([
    ("block", pa.int64()), ("lang", pa.string()), ("words", pa.int64()),
    ("at", pa.binary()), ("group", pa.binary()), ("keys", pa.binary()),
    ("groups", pa.list_(pa.struct([("key", pa.int64()), ("count", pa.int64()), ("head", pa.int64()),
                                   ("tail", pa.int64()), ("word", pa.string())]))),
    ("texts", pa.list_(pa.string()))])
_RELATION_TYPE = ("block long, lang string, words long, at binary, group binary, keys binary, "
                  "groups array<struct<key: long, count: long, head: long, tail: long, word: string>>, "
                  "texts array<string>")


def _row(block: int, lang: str, words: int, at: np.ndarray, group: np.ndarray, keys: np.ndarray,
         groups: list[dict], texts: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{
        "block": block, "lang": lang, "words": words, "at": tally.packed(np.diff(at, prepend=0).astype(np.uint32)),
        "group": tally.packed(group.astype(np.uint32)), "keys": tally.packed(keys), "groups": groups,
        "texts": texts}], _RELATION)


def _block(lang: str, docs: list[tuple[np.ndarray, np.ndarray, int]], data: np.ndarray,
           number: int) -> pa.RecordBatch:
    """The words of one language's documents. Positions grow by one inside a
    piece and by more from piece to piece."""
    at, ends, last = [], [], 0
    for hashes, starts, end in docs:
        breaks = np.flatnonzero(_IS_END[data[starts[0]:end]]) + starts[0]
        at.append(np.arange(len(starts)) + np.searchsorted(breaks, starts) + last + 2)
        last = int(at[-1][-1])
        ends.append(np.append(starts[1:], end))
    # Equal words of different languages have different keys.
    language = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
    keys, first, group = np.unique(mix(np.concatenate([d[0] for d in docs]) ^ language),
                                   return_index=True, return_inverse=True)
    starts, ends = np.concatenate([d[1] for d in docs])[first], np.concatenate(ends)[first]
    texts = [data[a:b].tobytes().rstrip(PIECE_ENDS + SPACES).lower().decode("utf-8", "replace")
             for a, b in zip(starts.tolist(), ends.tolist())]
    return _row((TaskContext.get().partitionId() << 32) + number, lang, len(group), np.concatenate(at),
                group, keys, [], texts)


def _all_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation of single words, before any is dropped."""
    hasher, made = WordHasher(PIECE_ENDS + SPACES), 0
    for batch in batches:
        data, ends = text_buffer(batch.column(1))
        langs = batch.column(0).to_pylist()
        held: dict[str, list] = {}
        size = 0
        for row, (hashes, starts) in enumerate(hasher.placed(batch.column(1))):
            if len(hashes):
                held.setdefault(langs[row], []).append((hashes, starts, int(ends[row + 1])))
                size += len(hashes)
            if size >= BLOCK_WORDS or row + 1 == len(langs):
                for lang, docs in held.items():
                    yield _block(lang, docs, data, made)
                    made += 1
                held, size = {}, 0


class _Occurrences:
    """One row of the relation; ``length`` is that of the phrases to find from it."""

    def __init__(self, row: dict, length: int):
        at = np.cumsum(tally.unpacked(row["at"], np.uint32).astype(np.int64))
        group = tally.unpacked(row["group"], np.uint32).astype(np.int64)
        keys = tally.unpacked(row["keys"], np.uint64)
        if length == 1:
            self.at, self.group, self.keys = at, group, keys
            self.heads = self.tails = np.zeros(len(keys), np.uint64)
            return
        # The relation is sorted, so adjacent positions stand in adjacent rows.
        near = np.flatnonzero(np.diff(at) == 1)
        heads, tails = keys[group[near]], keys[group[near + 1]]
        self.at = at[near]
        self.keys, first, self.group = np.unique(mix(heads * _PAIR + tails), return_index=True,
                                                 return_inverse=True)
        self.heads, self.tails = heads[first], tails[first]


def _ask(length: int, ranges: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _Occurrences(row, length)
                counts = np.bincount(found.group, minlength=len(found.keys))
                yield pa.RecordBatch.from_pylist(
                    list(tally.ask(row["block"], length, found.keys, counts, ranges)), tally.ASKED)
    return ask


def _keep_frequent(length: int, min_count: int) -> Callable:
    """Only occurrences of frequent groups stay; ``groups`` lists those that no
    lower block holds."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                found = _Occurrences(row, length)
                counts, firsts = tally.answers(row["told"], length)
                frequent = counts >= min_count
                place = np.cumsum(frequent) - 1
                stay = frequent[found.group]
                groups = [{"key": int(found.keys[k].astype(np.int64)), "count": int(counts[k]),
                           "head": int(found.heads[k].astype(np.int64)), "tail": int(found.tails[k].astype(np.int64)),
                           "word": row["texts"][k] if length == 1 else None}
                          for k in np.flatnonzero(frequent & firsts).tolist()]
                yield _row(row["block"], row["lang"], 0, found.at[stay], place[found.group[stay]],
                           found.keys[frequent], groups, [])
    return keep


def _longer(groups: DataFrame, shorter: DataFrame) -> DataFrame:
    """Words and part counts of phrases, from the phrases without their last and
    without their first word. ``lefts`` counts the first 1, 2, ... words, ``rights``
    the words that follow them."""
    head, tail = shorter.alias("h"), shorter.alias("t")
    return groups.join(head, F.col("head") == F.col("h.key")).join(tail, F.col("tail") == F.col("t.key")).select(
        groups["lang"], groups["key"], groups["count"],
        F.concat("h.words", F.slice("t.words", -1, 1)).alias("words"),
        F.concat("h.lefts", F.array("h.count")).alias("lefts"),
        F.concat(F.array("t.count"), "t.rights").alias("rights"),
        F.when(F.col("h.count") == groups["count"], F.col("h.key")).alias("same_head"),
        F.when(F.col("t.count") == groups["count"], F.col("t.key")).alias("same_tail"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT,
                     max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of two to ``max_words`` words that occur at least ``min_count``
    times in their language, and the number of words of every language.

    A phrase has ``lang``, ``words``, ``count`` and the counts of its parts at
    every cut (``lefts``, ``rights``). It is left out if a longer frequent phrase
    holds it and occurs as often. Then one with a single word more does so too,
    since it occurs no more often than the phrase and no less than the longer one.
    """
    read = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    spark, folder = docs.sparkSession, tally.new_folder(docs.sparkSession)
    relation = tally.store_blocks(read.mapInArrow(_all_words, _RELATION_TYPE), folder)
    sizes = materialize(relation.groupBy("lang").agg(F.sum("words").alias("n")))
    ranges = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // tally.RANGE_KEYS
    phrases, shorter = None, None
    for length in range(1, max_words + 1):
        asked = relation.select("block", "at", "group", "keys").mapInArrow(_ask(length, ranges), tally.ASKED_TYPE)
        before, folder = folder, tally.new_folder(spark)
        relation = tally.store_blocks(relation.join(tally.by_block(tally.totals(asked)), "block")
                                      .mapInArrow(_keep_frequent(length, min_count), _RELATION_TYPE), folder)
        # Nothing reads the relation of the length before again.
        delete_path(spark, before)
        groups = relation.select("lang", F.explode("groups").alias("g")).select("lang", "g.*")
        if length == 1:
            none = F.array().cast("array<bigint>")
            shorter = materialize(groups.select("lang", "key", "count", F.array("word").alias("words"),
                                                none.alias("lefts"), none.alias("rights")))
            continue
        found = materialize(_longer(groups, shorter))
        if length > 2:
            held = found.select(F.explode(F.array("same_head", "same_tail")).alias("key")).where("key is not null")
            shorter = shorter.join(held, "key", "left_anti")
            phrases = shorter if phrases is None else phrases.unionByName(shorter)
        shorter = found.drop("same_head", "same_tail")
    return (shorter if phrases is None else phrases.unionByName(shorter)), sizes


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 limit: int = PHRASES) -> DataFrame:
    """The ``limit`` phrases of every language that most exceed chance.

    Words are runs of characters other than spaces and tabs, with small ASCII
    letters; phrases don't cross sentence marks or line ends. Cut after k words,
    a phrase that occurs ``a`` times scores 1000 a n / (l r), rounded down: ``l``
    and ``r`` count the two parts, ``n`` all words of the language. The cut that
    scores lowest counts, the first of equal ones. Ties in score go by ``a``, then
    by the phrase. Null texts have no words, a null language is ``und``, and rows
    that repeat others count like any. Arithmetic is exact up to 38 digits.
    """
    phrases, sizes = frequent_phrases(docs, min_count, max_words)
    cuts = F.expr("""transform(lefts, (l, k) -> struct(
        (1000BD * cast(a as decimal(15,0)) * cast(n as decimal(18,0))) div
        (cast(l as decimal(18,0)) * cast(rights[k] as decimal(18,0))) as score, k, l, rights[k] as r))""")
    scored = (phrases.withColumnRenamed("count", "a").join(sizes, "lang")
              .select("lang", F.array_join("words", " ").alias("phrase"), "a", "n", F.array_min(cuts).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(DEALS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(dealt)).where(F.col("rank") <= limit)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= limit)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
