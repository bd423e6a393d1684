"""The daily run over several deliveries, repeated and broken off."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import same_rows
from tillroll.operators.changes import apply_line_changes, orphan_changes
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.feed import quarantined_feed_rows, valid_feed_lines
from tillroll.operators.orders import ORDER_COLUMNS, order_features
from tillroll.plans.daily import DailyStore
from tillroll.session import list_dirs
from tillroll.sources import tables


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return [read(spark, small_dir) for read in (tables.invoice_lines, tables.line_changes, tables.invoice_feed)]


@pytest.fixture(scope="module")
def expected(inputs):
    """Everything at once, without a store."""
    lines, changes, feed = inputs
    both = apply_line_changes(lines, changes).unionByName(valid_feed_lines(feed), allowMissingColumns=True)
    return order_features(clean_lines(both)).select(*ORDER_COLUMNS).collect()


def test_deliveries_in_parts_end_in_the_same_table(spark, inputs, expected, scratch, monkeypatch):
    lines, changes, feed = inputs
    store = DailyStore(spark, scratch)
    early = F.pmod(F.xxhash64("feed_file"), F.lit(2)) == 0
    store.run(lines, changes.where("changed_at < '2011-07-01'"), feed.where(early))
    before = store.orders().collect()

    # A run that fails after lines and quarantine were written changes no table.
    def fail(*_):
        raise RuntimeError("executor lost")
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(DailyStore, "_refresh", fail)
        store.run(lines, changes, feed)
    assert same_rows(DailyStore(spark, scratch).orders().collect(), before)

    store.run(lines, changes, feed)
    assert same_rows(store.orders().collect(), expected)
    kept = {name: (t.schema, t.parts) for name, t in store.group.indexes().items()}
    store.run(lines, changes, feed)
    assert {name: (t.schema, t.parts) for name, t in store.group.indexes().items()} == kept
    assert same_rows(store.quarantine.read().collect(), quarantined_feed_rows(feed).collect())
    assert same_rows(store.orphan_changes.read().collect(), orphan_changes(changes, lines).collect())


def test_opening_a_store_writes_its_lines_once(spark, inputs, scratch):
    store = DailyStore(spark, scratch)
    store.run(*inputs)
    written = [folder for folder in list_dirs(spark, f"{scratch}/data")
               if any(part.startswith("invoice_group=") for part in list_dirs(spark, f"{scratch}/data/{folder}"))]
    # The corrected lines and the delivered ones.
    assert len(written) == 2
