import pytest

from tests.helpers import T, lines_df
from tillroll.operators.changes import apply_line_changes, orphan_changes

CHANGE_SCHEMA = ("change_id bigint, line_id bigint, op string, quantity bigint, "
                 "unit_price double, changed_at timestamp_ntz")


def test_apply_changes(spark):
    lines = lines_df(spark, [
        (i, "1", "A", "x", 10, T(2011, 1, 1), 1.0, "1", "UK", T(2011, 1, 1)) for i in (1, 2, 3, 4)])
    changes = spark.createDataFrame([
        (10, 1, "update", 5, None, T(2011, 2, 1)),
        (11, 1, "update", None, 2.5, T(2011, 2, 2)),
        (12, 1, "update", 7, None, T(2011, 2, 1)),   # same time, larger id wins
        (20, 2, "update", 3, None, T(2011, 2, 1)),
        (21, 2, "delete", None, None, T(2011, 2, 2)),
        (22, 2, "update", 9, None, T(2011, 2, 3)),   # deleted lines stay deleted
        (30, 3, "rename", 1, 1.0, T(2011, 2, 1)),    # unknown op: ignored
        (40, 99, "update", 1, None, T(2011, 2, 1)),  # no such line: ignored
    ], CHANGE_SCHEMA)
    got = {r.line_id: (r.quantity, r.unit_price) for r in apply_line_changes(lines, changes).collect()}
    assert got == {1: (7, 2.5), 3: (10, 1.0), 4: (10, 1.0)}
    again = apply_line_changes(apply_line_changes(lines, changes), changes)
    assert {r.line_id: (r.quantity, r.unit_price) for r in again.collect()} == got
    assert [r.change_id for r in orphan_changes(changes, lines).collect()] == [40]


def test_store_merge_is_narrow_and_idempotent(spark, scratch):
    from tillroll.plans.line_store import LineStore
    lines = lines_df(spark, [
        (i, "1", "A", "x", 10, T(2011, 1, 1), 1.0, "1", "UK", T(2011, 1, 1)) for i in range(1, 9)])
    changes = spark.createDataFrame([
        (1, 3, "update", 4, None, T(2011, 2, 1)),
        (2, 5, "delete", None, None, T(2011, 2, 1)),
        (3, 42, "update", 4, None, T(2011, 2, 1)),
    ], CHANGE_SCHEMA)
    store = LineStore(spark, scratch, lines_per_range=3)
    store.load(lines)
    before = set(store.lines().inputFiles())
    touched = store.merge(changes)
    assert touched == ["1"]
    assert len(before & set(store.lines().inputFiles())) == len(before) - 1 == 2
    first = sorted((r.line_id, r.quantity) for r in store.lines().collect())
    assert first == [(1, 10), (2, 10), (3, 4), (4, 10), (6, 10), (7, 10), (8, 10)]
    store.merge(changes)
    assert sorted((r.line_id, r.quantity) for r in store.lines().collect()) == first


def test_score_store_merges_idempotently(spark, scratch):
    from tillroll.plans.score_store import ScoreStore
    schema = ("score_id bigint, model_version string, invoice_no string, customer_id string, "
              "country string, score double, scored_at timestamp_ntz")
    first = spark.createDataFrame([
        (1, "a", "100", "7", "UK", 0.2, T(2011, 1, 1)),
        (2, "a", "101", None, "UK", 0.9, T(2011, 1, 1)),
        (3, "b", "100", "7", "UK", 0.4, T(2011, 1, 1)),
    ], schema)
    later = spark.createDataFrame([
        (4, "a", "100", "7", "UK", None, T(2011, 2, 1)),
        (5, "a", "101", None, "UK", 0.1, T(2011, 1, 1)),   # same time, larger id wins
        (2, "a", "101", None, "UK", 0.9, T(2011, 1, 1)),   # sent again
    ], schema)
    store = ScoreStore(spark, scratch, buckets=4)
    store.merge(first.limit(0))
    empty = store.current()
    assert empty.count() == 0
    store.merge(first)
    assert store.current().dtypes == empty.dtypes
    store.merge(later)
    store.merge(later)
    cur = {(r.model_version, r.invoice_no): (r.score_id, r.score, r.rescored)
           for r in store.current().collect()}
    assert cur == {("a", "100"): (4, None, 2), ("a", "101"): (5, 0.1, 2), ("b", "100"): (3, 0.4, 1)}


def test_merge_that_fails_leaves_the_lines(spark, scratch, monkeypatch):
    from tillroll.plans.line_store import LineStore
    from tillroll.plans.part_table import PartTable
    lines = lines_df(spark, [
        (i, "1", "A", "x", 10, T(2011, 1, 1), 1.0, "1", "UK", T(2011, 1, 1)) for i in (1, 2)])
    changes = spark.createDataFrame([(1, 2, "delete", None, None, T(2011, 2, 1))], CHANGE_SCHEMA)
    store = LineStore(spark, scratch)
    store.load(lines.limit(0))
    assert store.lines().count() == 0
    store.load(lines)

    def fails(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(PartTable, "_point_to", fails)
        with pytest.raises(OSError):
            store.merge(changes)
    assert store.lines().count() == 2
    store.merge(changes)
    assert [r.line_id for r in store.lines().collect()] == [1]
