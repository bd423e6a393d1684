"""Near-duplicate documents by a join on the coordinates of MinHash signatures.

Every distinct set of word shingles gets a signature of 64 numbers; two sets agree
in each with a probability equal to their similarity. A signature is posted under
its 64 pairs of coordinate and value. Sets of similarity 0.75 agree in 48 on
average and in 30 or more but for one pair in two million, so:

* a set that shares fewer than 30 of its pairs with any other set has no partner;
* in a common order from rare to frequent pairs, two sets that agree in 30 share
  one of their first 35, so only those are posted, and frequent ones are skipped.

Links are confirmed on full shingle sets. Components need not see every link of a
large group of copies: first every set is compared with one leader, then sets are
compared only across the components so found, against blocks of sets at a time.

Documents that share boilerplate but little else meet under many pairs. Where a pair
brings too many components together, its sets are posted under their shingles instead,
from rare to frequent: similar sets share one among their rarest quarter, while
boilerplate is too frequent to be posted. So such documents are never all compared.
Before that, each set there is compared with one block, which is enough for most of
those that belong to a large group of copies but differ from their leader.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import pack, unpack
from tillroll.llm.components import connected_components
from tillroll.llm.words import WHITE_SPACE, WordHasher, shingles
from tillroll.session import materialize
from tillroll.sources.tables import read_table

COORDINATES = 64
MATCHES = 30
SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Sets and shingles held at once while others are compared with them.
BLOCK_SETS = 128
BLOCK_SHINGLES = 1_000_000
# Sets that may be compared with all others under one coordinate pair.
CROWDED = 128
# Bits in the map of wanted documents, dealt over rows of 32,768 (4 KB).
MAP_BITS = 1 << 27
_ROW_BITS = 1 << 15
_MULTIPLIERS = (np.random.default_rng(20).integers(0, 2 ** 32, COORDINATES, dtype=np.uint64)
                | np.uint64(1)).astype(np.uint32)[:, None]


def signature(found: np.ndarray) -> np.ndarray:
    """The lowest value of the set under each of 64 hash functions."""
    high = (found >> np.uint64(32)).astype(np.uint32)[None, :]
    lowest = np.full(COORDINATES, 2 ** 32 - 1, np.uint32)
    for at in range(0, high.shape[1], 4096):
        np.minimum(lowest, (high[:, at:at + 4096] * _MULTIPLIERS).min(1), out=lowest)
    return lowest.view(np.int32)


def _set_id(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found, digest_size=8).digest(), "little", signed=True)


def _signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size, id and signature of a text's shingle set; null id if it is empty."""
    hasher = WordHasher(WHITE_SPACE)
    for texts in batches:
        sizes, ids, signatures = [], [], []
        for words in hasher.rows(texts):
            found = shingles(words, SHINGLE_WORDS)
            sizes.append(len(found))
            ids.append(_set_id(found) if len(found) else None)
            if len(found):
                signatures.append(signature(found))
        ends = np.concatenate([[0], np.cumsum(np.array(sizes, int) > 0)]) * COORDINATES
        values = np.concatenate([np.zeros(0, np.int32), *signatures])
        yield pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
            ["n", "set_id", "signature"])


def _shingled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hasher = WordHasher(WHITE_SPACE)
    for texts in batches:
        sets = [shingles(words, SHINGLE_WORDS) for words in hasher.rows(texts)]
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        yield pa.StructArray.from_arrays(
            [pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
            ["set_id", "shingles"])


def _from_text(function: Callable, fields: str) -> Column:
    """Marked as non-deterministic so that filters are not moved below it, which
    would run it twice."""
    return F.arrow_udf(function, f"struct<{fields}>").asNondeterministic()("text")


def _postings(sets: DataFrame) -> DataFrame:
    """(pair, set_id) for the rarest shared coordinate pairs of every set that
    shares at least 30 with others: all but its 29 most frequent ones."""
    pairs = sets.select("set_id", F.posexplode("signature").alias("at", "value")).select(
        "set_id", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value").cast("long")).alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    by_set = pairs.join(shared, "pair").groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct("sets", "pair"))).alias("pairs"))
    return (by_set.where(F.size("pairs") >= MATCHES)
            .select("set_id", F.explode(F.expr(f"slice(pairs, 1, size(pairs) - {MATCHES - 1})")).alias("p"))
            .select("p.pair", "set_id"))


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(pair, set_id) for the shingles that similar sets can meet under: of those
    that several of ``sets`` hold, all but the most frequent three quarters of the set.

    A similar set holds three quarters of this one, so the rarest shingle of both has
    at least that many less one behind it. Rows are ranked as they stream by, so long
    texts need no memory."""
    needed = F.ceil(F.col("n") * SIMILARITY_PERCENT / 100)
    held = sets.select("set_id", needed.alias("needed"), F.explode("shingles").alias("pair"))
    shared = held.groupBy("pair").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    frequent_first = Window.partitionBy("set_id").orderBy(F.desc("sets"), "pair")
    return (held.join(shared, "pair").withColumn("place", F.row_number().over(frequent_first))
            .where("place >= needed").select("pair", "set_id"))


def _meeting_pairs(postings: DataFrame, grouped: DataFrame) -> DataFrame:
    """The pairs under which components meet, with the component most frequent
    there (``main``) and the number of sets outside it (``others``)."""
    return (postings.join(grouped, "set_id").groupBy("pair", "component").agg(F.count(F.lit(1)).alias("sets"))
            .groupBy("pair").agg(F.max_by("component", F.struct("sets", "component")).alias("main"),
                                 (F.sum("sets") - F.max("sets")).alias("others"))
            .where("others > 0"))


def _across(postings: DataFrame, grouped: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sets outside the main component of a pair, with every block they meet there."""
    mixed = postings.join(grouped, "set_id").join(pairs, "pair")
    places = mixed.select("pair", "leader", "part").distinct()
    return (mixed.where("component <> main").select("pair", "set_id", "component")
            .join(places, "pair").select("leader", "part", "set_id", "component").distinct())


def _join_crowds(postings: DataFrame, grouped: DataFrame, full: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Compare the sets outside the main component of a crowded pair with one block
    of that component each. Returns the links and ``grouped`` with the components
    that sets moved to; None without crowded pairs."""
    crowded = materialize(_meeting_pairs(postings, grouped).where(F.col("others") > CROWDED))
    if crowded.isEmpty():
        return None
    mixed = postings.join(grouped, "set_id").join(crowded, "pair")
    # The lowest leader there and its last part; sets are dealt over all its parts.
    target = mixed.where("component = main").groupBy("pair").agg(
        F.min(F.struct("leader", F.negative("part").alias("last"))).alias("to"))
    compared = materialize(mixed.where("component <> main").select("pair", "set_id", "component").join(target, "pair")
                           .select("to.leader", F.pmod(F.xxhash64("set_id"), 1 - F.col("to.last")).alias("part"),
                                   "set_id", "component").distinct())
    blocks = grouped.join(compared.select("leader", "part").distinct(), ["leader", "part"])
    links = materialize(_links(blocks, compared, full))
    moved = (links.join(grouped.select(F.col("set_id").alias("b"), F.col("component").alias("met")), "b")
             .groupBy(F.col("a").alias("set_id")).agg(F.min("met").alias("met")))
    return links, materialize(grouped.join(moved, "set_id", "left").select(
        "set_id", "leader", "part", F.coalesce("met", "component").alias("component")))


def comparisons(postings: DataFrame, grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets to compare across components (``set_id``, ``component``), each with
    a block (``leader``, ``part``) of ``grouped`` that may hold sets similar to it."""
    pairs = materialize(_meeting_pairs(postings, grouped))
    compared = _across(postings, grouped, pairs.where(F.col("others") <= CROWDED))
    crowded = pairs.where(F.col("others") > CROWDED)
    if crowded.isEmpty():
        return compared
    crowd = postings.join(crowded, "pair", "left_semi").select("set_id").distinct()
    # Stored, since the shingles are read twice.
    wanted = materialize(probably_named(sets.select("set_id", "n", "shingles"), crowd, "set_id")
                         .join(crowd, "set_id", "left_semi"))
    rare = materialize(_rare_shingles(wanted))
    return compared.union(_across(rare, grouped, _meeting_pairs(rare, grouped))).distinct()


def _row_arrays(column: pa.Array) -> list[np.ndarray]:
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets have the required similarity."""
    if 100 * min(len(a), len(b)) < SIMILARITY_PERCENT * max(len(a), len(b)):
        return False
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    common = int(np.count_nonzero(large[at] == small))
    return 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common)


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block, its own sets before those to compare with them.
    Yields for each compared set one link to every other component it meets."""
    block, held = None, []
    for batch in batches:
        links = []
        columns = {name: batch.column(name) for name in batch.schema.names}
        keys = list(zip(*(columns[c].to_pylist() for c in ("leader", "part"))))
        ids, components, roles = (columns[c].to_pylist() for c in ("set_id", "component", "compared"))
        signatures = _row_arrays(columns["signature"])
        # Hashes are sorted as unsigned numbers.
        sets = [found.view(np.uint64) for found in _row_arrays(columns["shingles"])]
        for k, key in enumerate(keys):
            if key != block:
                block, held, stacked = key, [], None
            if not roles[k]:
                # Copies, so that the block does not keep whole batches alive.
                held.append((ids[k], components[k], signatures[k].copy(), sets[k].copy()))
                stacked = None
                continue
            if not held:
                continue
            if stacked is None:
                stacked = np.stack([h[2] for h in held])
            matches = (stacked == signatures[k]).sum(1)
            met = {components[k]}
            for at in np.argsort(-matches, kind="stable"):
                if matches[at] < MATCHES:
                    break
                other, component, _, shingled = held[at]
                if component not in met and _similar(shingled, sets[k]):
                    met.add(component)
                    links.append((ids[k], other))
        yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)],
                                         ["a", "b"])


def _links(blocks: DataFrame, compared: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the sets of ``compared`` and those of ``blocks`` with the
    same ``leader`` and ``part``; both have ``set_id`` and ``component``."""
    columns = ["leader", "part", "set_id", "component"]
    rows = (blocks.select(*columns, F.lit(False).alias("compared"))
            .union(compared.select(*columns, F.lit(True).alias("compared"))))
    return (rows.join(probably_named(sets, rows, "set_id"), "set_id").repartition("leader", "part").sortWithinPartitions("leader", "part", "compared")
            .mapInArrow(_link_blocks, "a long, b long"))


def probably_named(rows: DataFrame, named: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose ``key`` is in ``named``, and few others.

    Ids are looked up by hash in a bitmap of at most 16 MB that every task holds, so
    no text or set is shuffled to find that it isn't wanted."""
    place = F.pmod(F.xxhash64(key), F.lit(MAP_BITS))
    row, bit = F.floor(place / _ROW_BITS), place % _ROW_BITS
    bitmap = named.groupBy(row.alias("row")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), 1)), 16, 10).cast("long")
    return rows.join(F.broadcast(bitmap), (row == F.col("row")) & (F.getbit(byte, bit % 8) == 1), "left_semi")


def _with_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links).withColumnRenamed("node", "set_id")
    return nodes.join(found, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))


def _similar_sets(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets which similar pairs connect."""
    sets = (signed.where("set_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("holder"), F.first("signature").alias("signature"),
                 F.first("n").alias("n")))
    postings = materialize(_postings(sets))
    nodes = postings.select("set_id").distinct().join(sets, "set_id")
    # The texts of candidates are read again, since keeping the sets of all
    # documents would take more room than the documents themselves.
    holders = materialize(nodes.select(F.col("holder").alias("doc_id")).distinct())
    texts = probably_named(docs.select("doc_id", "text"), holders).join(holders, "doc_id", "left_semi")
    shingled = (texts.select(_from_text(_shingled, "set_id: long, shingles: array<long>").alias("s")).select("s.*")
                .dropDuplicates(["set_id"]).join(nodes.select("set_id", "signature", "n"), "set_id"))
    stored = materialize(shingled)
    full = stored.drop("n")

    # The leader of a set: the lowest set under one of its pairs, taken from most pairs.
    lowest = postings.groupBy("pair").agg(F.min("set_id").alias("leader"))
    leaders = (postings.join(lowest, "pair").where("set_id <> leader").groupBy("set_id", "leader")
               .agg(F.count(F.lit(1)).alias("pairs"))
               .groupBy("set_id").agg(F.max_by("leader", F.struct("pairs", "leader")).alias("leader")))
    led = stored.select("set_id", "n").join(leaders, "set_id", "left").withColumn(
        "leader", F.coalesce("leader", "set_id"))
    parts = led.groupBy("leader").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).alias("parts"))
    placed = materialize(led.join(parts, "leader").select(
        "set_id", "leader", F.pmod(F.xxhash64("set_id"), "parts").alias("part")))
    followers = placed.where("set_id <> leader").withColumn("component", F.col("set_id"))
    heads = followers.select("leader", "part", F.col("leader").alias("set_id"),
                             F.col("leader").alias("component")).distinct()
    first = materialize(_links(heads, followers, full))

    # A set now belongs to its leader if they are linked, or one step further to
    # the leader's own. Sets of one such group are connected.
    linked = first.select(F.col("a").alias("set_id"), F.col("b").alias("above"))
    above = linked.select(F.col("set_id").alias("above"), F.col("above").alias("top"))
    grouped = materialize(placed.join(linked.join(above, "above", "left"), "set_id", "left").select(
        "set_id", "leader", "part", F.coalesce("top", "above", "set_id").alias("component")))

    joined = _join_crowds(postings, grouped, full)
    if joined:
        first, grouped = first.union(joined[0]), joined[1]
    compared = materialize(comparisons(postings, grouped, stored))
    blocks = grouped.join(compared.select("leader", "part").distinct(), ["leader", "part"])
    return first.union(materialize(_links(blocks, compared, full)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose word shingles agree by 75 percent or more.

    A document's set holds its distinct runs of five words, or all its words if
    there are fewer, with small ASCII letters. Returns per row of ``docs`` its
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that
    links reach) and ``kept`` (whether it is that document). Empty and null
    texts are linked with nothing. Rows that repeat an id are judged by their
    own text; rows without an id link others only as exact copies and are kept.

    Sets are known by a 64-bit hash, as are shingles.
    """
    signed = materialize(docs.select("doc_id", _from_text(
        _signed, "n: long, set_id: long, signature: array<int>").alias("s"))
                         .select("doc_id", "s.*"))
    links = _similar_sets(docs, signed)
    labelled = _with_component(signed.select("doc_id", "n", "set_id"), links)
    lowest = labelled.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("lowest"))
    return labelled.join(lowest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("lowest")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _repeat(doc_id: Column, text: Column) -> Column:
    return F.row_number().over(Window.partitionBy(doc_id, F.xxhash64(text)).orderBy(doc_id))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group, the one with the smallest id, with the columns
    it came with. A row that repeats another's id and text goes as well."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    numbered = pack(docs).withColumn("repeat", _repeat(F.col("id"), F.col("text")))
    return unpack(numbered.join(kept, F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
                  .where("repeat = 1"), docs, [])
