"""Log-probability of whole texts under a smoothed trigram model of the corpus.

The model is an automaton. A state stands for the last word or the last two words, an
arc for a word that followed them in training. Where a state lacks an arc, its failure
arc leads to the shorter state at the price of a backoff weight. One walk over a text
adds up the weights.

All documents teach and use the model, so neither a task nor the driver holds it.
Documents are stored in blocks of word numbers; a block asks for the corpus counts of
its own n-grams and builds the part of the automaton that its texts can reach.

Counts are smoothed towards the shorter context: with c(h) occurrences of a context,
p(w | h) = (c(h w) + s p(w | shorter)) / (c(h) + s), where s is the strength of its
length. Below one word stands (c(w) + 1) / (N + V + 1), for N training tokens of V kinds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tillroll.llm import tally
from tillroll.llm.words import WHITE_SPACE, WordHasher, mix
from tillroll.session import materialize
from tillroll.sources.tables import read_table

STRENGTHS = (1000.0, 50.0)
# Two-word states need as many occurrences; rarer ones say nothing that their arcs don't.
MIN_CONTEXT = 2
BLOCK_WORDS = 1 << 19
TEST_SHARE, TEST_REMAINDER = 7, 2
WORDS, PAIRS, TRIPLES = 1, 2, 3
_END = np.uint64(1)
_NEXT = np.uint64(0x9FB21C651E98DF25)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in seven by a checksum of
    its id. A null id counts as an empty one."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % TEST_SHARE == TEST_REMAINDER


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of words in their block's sorted list of keys."""
    hasher, made = WordHasher(WHITE_SPACE), 0
    for batch in batches:
        first, held, size = 0, [], 0
        for row, hashes in enumerate(hasher.rows(batch.column(2))):
            held.append(np.append(hashes, _END))
            size += len(held[-1])
            if size >= BLOCK_WORDS or row + 1 == len(batch):
                keys, words = np.unique(np.concatenate(held), return_inverse=True)
                ends = np.cumsum([len(h) for h in held])
                whole = lambda values: pa.ListArray.from_arrays(
                    pa.array([0, len(held)], pa.int32()), values.slice(first, len(held)))
                training = sum(len(h) for h, test in zip(held, batch.column(1)[first:].to_pylist()) if not test)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(TaskContext.get().partitionId() << 32) + made], pa.int64()),
                     pa.array([training], pa.int64()), whole(batch.column(0)), whole(batch.column(1)),
                     *(pa.array([tally.packed(v)], pa.binary())
                       for v in (ends.astype(np.uint32), words.astype(np.uint32), keys))],
                    ["block", "training", "ids", "held_out", "ends", "words", "keys"])
                made += 1
                first, held, size = row + 1, [], 0


class _Grams:
    """The n-grams of one block. Every text follows the end of another."""

    def __init__(self, row: dict):
        self.ends = tally.unpacked(row["ends"], np.uint32).astype(np.int64)
        self.words = tally.unpacked(row["words"], np.uint32).astype(np.int64)
        self.keys = tally.unpacked(row["keys"], np.uint64)
        self.training = np.repeat(~np.array(row["held_out"], bool), np.diff(self.ends, prepend=0))
        before = np.roll(self.words, 1)
        self.pair_keys, self.pair_first, self.pairs = np.unique(
            mix(self.keys[before] * _NEXT + self.keys[self.words]), return_index=True, return_inverse=True)

    def triples(self, pair_counts: np.ndarray) -> None:
        """Find the triples that follow a two-word state and end in a known pair."""
        follows = np.ones(len(self.words), bool)
        follows[0] = False
        follows[self.ends[:-1]] = False
        state = np.roll(self.pairs, 1)
        at = np.flatnonzero(follows & (pair_counts[state] >= MIN_CONTEXT) & (pair_counts[self.pairs] > 0))
        self.triple_keys, first, self.triple_of = np.unique(
            mix(self.pair_keys[state[at]] * _NEXT + self.keys[self.words[at]]), return_index=True, return_inverse=True)
        self.triple_at = at
        self.triple_first = at[first]

    def ask(self, block: int, kind: int, ranges: int) -> list[dict]:
        keys, of, training = {
            WORDS: lambda: (self.keys, self.words, self.training),
            PAIRS: lambda: (self.pair_keys, self.pairs, self.training),
            TRIPLES: lambda: (self.triple_keys, self.triple_of, self.training[self.triple_at]),
        }[kind]()
        return list(tally.ask(block, kind, keys, np.bincount(of[training], minlength=len(keys)), ranges))


def _each(function: Callable[[dict], pa.RecordBatch]) -> Callable:
    """Blocks are worked on one at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                yield function({name: column[at].as_py() for name, column in zip(batch.schema.names, batch.columns)})
    return run


def _ask_short(ranges: int) -> Callable:
    def ask(row: dict) -> pa.RecordBatch:
        grams = _Grams(row)
        return pa.RecordBatch.from_pylist(
            [asked for kind in (WORDS, PAIRS) for asked in grams.ask(row["block"], kind, ranges)], tally.ASKED)
    return _each(ask)


def _ask_triples(ranges: int) -> Callable:
    def ask(row: dict) -> pa.RecordBatch:
        grams = _Grams(row)
        grams.triples(tally.answers(row["told"], PAIRS)[0])
        return pa.RecordBatch.from_pylist(grams.ask(row["block"], TRIPLES, ranges), tally.ASKED)
    return _each(ask)


class Automaton:
    """States, arcs and failure arcs for the n-grams of one block.

    State 0 knows no word, state 1 + w the word w, and the states above two words.
    """

    def __init__(self, grams: _Grams, counts: np.ndarray, pair_counts: np.ndarray, triple_counts: np.ndarray,
                 base: np.ndarray, strengths: tuple[float, float]):
        one, two = strengths
        size = self.size = len(counts)
        first = grams.pair_first
        head, tail = np.roll(grams.words, 1)[first], grams.words[first]
        pair_chance = (pair_counts + one * base[tail]) / (counts[head] + one)
        # Where a word leads: to the state of the last two words if there is one.
        after = np.where(counts > 0, 1 + np.arange(size), 0)
        after_pair = np.where(pair_counts >= MIN_CONTEXT, 1 + size + np.arange(len(first)), after[tail])
        state = np.roll(grams.pairs, 1)[grams.triple_first]
        last = grams.pairs[grams.triple_first]
        triple_chance = (triple_counts + two * pair_chance[last]) / (pair_counts[state] + two)
        known, seen = pair_counts > 0, triple_counts > 0
        source = np.concatenate([np.zeros(size, np.int64), 1 + head[known], 1 + size + state[seen]])
        word = np.concatenate([np.arange(size), tail[known], grams.words[grams.triple_first][seen]])
        self.arcs = dict(zip((source * size + word).tolist(), range(len(source))))
        self.weights = np.log10(np.concatenate([base, pair_chance[known], triple_chance[seen]])).tolist()
        self.targets = np.concatenate([after, after_pair[known], after_pair[last[seen]]]).tolist()
        self.failures = np.concatenate([[0], np.zeros(size, np.int64), after[tail]]).tolist()
        self.backoffs = np.log10(np.concatenate(
            [[1.0], one / (counts + one), two / (pair_counts + two)])).tolist()

    def score(self, words: list[int], state: int) -> float:
        """Walk over one text from ``state``; the sum of all weights passed."""
        arcs, size, total = self.arcs.get, self.size, 0.0
        weights, targets, failures, backoffs = self.weights, self.targets, self.failures, self.backoffs
        for word in words:
            arc = arcs(state * size + word)
            while arc is None:
                total += backoffs[state]
                state = failures[state]
                arc = arcs(state * size + word)
            total += weights[arc]
            state = targets[arc]
        return total


_SCORED = pa.schema([(name, pa.list_(kind)) for name, kind in (
    ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()))])


def _score(tokens: int, kinds: int, strengths: tuple[float, float]) -> Callable:
    """Scores of all texts of a block, in their order."""
    def score(row: dict) -> pa.RecordBatch:
        grams = _Grams(row)
        counts, pair_counts, triple_counts = (tally.answers(row["told"], kind)[0] for kind in (WORDS, PAIRS, TRIPLES))
        grams.triples(pair_counts)
        base = (counts + 1) / (tokens + kinds + 1)
        automaton = Automaton(grams, counts, pair_counts, triple_counts, base, strengths)
        end = int(np.searchsorted(grams.keys, _END))
        start = 1 + end if counts[end] else 0
        starts = np.concatenate([[0], grams.ends[:-1]])
        values = [grams.ends - starts, np.add.reduceat((counts > 0)[grams.words].astype(np.int64), starts),
                  np.add.reduceat(np.log10(base)[grams.words], starts),
                  [automaton.score(grams.words[a:b].tolist(), start) for a, b in zip(starts, grams.ends)]]
        return pa.RecordBatch.from_arrays(
            [pa.array([row["block"]], pa.int64()), *(pa.array([v], field.type) for v, field in zip(values, _SCORED))],
            ["block", *_SCORED.names])
    return _each(score)


def text_scores(docs: DataFrame, test: Column | None = None,
                strengths: tuple[float, float] = STRENGTHS) -> DataFrame:
    """Score every text with a trigram model learned from those not in ``test``.

    Tokens are words between white space, with small ASCII letters, and one end per
    text; a null text holds only the end. Returns per row of ``docs`` its ``doc_id``,
    ``held_out`` (whether it is in ``test``, by default one in seven), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (all training tokens),
    ``base_score`` (log10 probability from single words) and ``score`` (that of the
    model). Rows that repeat others count and are scored like any. Without training
    texts every token is unknown. Words are known by 64-bit hashes.
    """
    test = held_out(F.col("doc_id")) if test is None else F.coalesce(test, F.lit(False))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = tally.store_blocks(
        docs.select("doc_id", test.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(_blocks, f"block long, training long, ids array<{id_type}>, held_out array<boolean>, "
                             "ends binary, words binary, keys binary"), tally.new_folder(docs.sparkSession))
    grams = blocks.drop("ids", "training")
    tokens = blocks.agg(F.sum("training")).first()[0] or 0
    ranges = 1 + tokens // tally.RANGE_KEYS
    short = materialize(tally.totals(grams.mapInArrow(_ask_short(ranges), tally.ASKED_TYPE)))
    kinds = short.where(F.col("kind") == WORDS).agg(F.sum("found")).first()[0] or 0
    asked = grams.join(tally.by_block(short.where(F.col("kind") == PAIRS)), "block").mapInArrow(
        _ask_triples(ranges), tally.ASKED_TYPE)
    told = tally.by_block(short.union(tally.totals(asked)))
    scored = grams.join(told, "block").mapInArrow(
        _score(tokens, kinds, strengths),
        "block long, n_tokens array<long>, n_known array<long>, base_score array<double>, score array<double>")
    names = ["n_tokens", "n_known", "base_score", "score"]
    return (blocks.select("block", "ids", "held_out").join(scored, "block")
            .select(F.explode(F.arrays_zip("ids", "held_out", *names)).alias("d"))
            .select(F.col("d.ids").alias("doc_id"), "d.held_out", "d.n_tokens", "d.n_known",
                    F.lit(tokens).cast("long").alias("train_tokens"), "d.base_score", "d.score"))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all ``documents``."""
    return text_scores(read_table(spark, data_dir, "documents"))
