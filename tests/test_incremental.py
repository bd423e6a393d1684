import pytest
from pyspark.sql import functions as F

from tests.helpers import T, lines_df, same_rows
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.orders import order_features
from tillroll.plans.incremental import OrderFeatureStore, refresh_order_features
from tillroll.plans.part_table import PartTable
from tillroll.sources import tables


def _at(ts):
    return F.lit(ts).cast("timestamp_ntz")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_updates_equal_full_build(spark, request, scratch, folder):
    lines = tables.invoice_lines(spark, request.getfixturevalue(folder))
    first = F.col("loaded_at") < _at("2011-06-01 00:00:00")
    second = ~first & (F.col("loaded_at") < _at("2011-10-15 00:00:00"))
    third = F.col("loaded_at") >= _at("2011-10-15 00:00:00")
    store = OrderFeatureStore(spark, scratch, group_digits=3)
    store.rebuild(lines.where(first))
    store.update(lines.where(second))
    store.update(lines.where(third))
    full = order_features(clean_lines(lines))
    assert same_rows(store.orders().collect(), full.collect())
    # Landing the same lines again changes nothing.
    store.update(lines.where(third))
    assert same_rows(store.orders().collect(), full.collect())


def _orders(spark, months, customer="7"):
    return lines_df(spark, [(m, str(536000 + 1000 * m), "A", "x", 1, T(2011, m, 5), 1.0, customer, "UK", T(2011, m, 5))
                            for m in months])


def test_a_new_day_writes_only_its_month(spark, scratch):
    store = OrderFeatureStore(spark, scratch, group_digits=3)
    store.rebuild(_orders(spark, range(1, 9)))
    before = set(store.orders_table.read().inputFiles()), set(store.lines_table.read().inputFiles())
    assert store.update(_orders(spark, [9])) == ["2011-09"]
    assert before[0] < set(store.orders_table.read().inputFiles())
    assert before[1] < set(store.lines_table.read().inputFiles())
    assert store.orders().where("PastOrders = 8").count() == 1


def test_update_that_fails_can_be_repeated(spark, scratch, monkeypatch):
    """The last write of an update fails after its files are there."""
    store = OrderFeatureStore(spark, scratch, group_digits=3)
    store.rebuild(_orders(spark, [1, 2, 4]))
    stored = store.orders().collect()
    point_to = PartTable._point_to

    def fails(table, *args):
        if table.root.endswith("orders"):
            raise OSError("made up for the test")
        point_to(table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(PartTable, "_point_to", fails)
        with pytest.raises(OSError):
            store.update(_orders(spark, [3]))
    assert same_rows(store.orders().collect(), stored)
    store.update(_orders(spark, [3]))
    full = order_features(clean_lines(_orders(spark, [1, 2, 3, 4])))
    assert same_rows(store.orders().collect(), full.collect())


def test_store_without_lines(spark, scratch):
    store = OrderFeatureStore(spark, scratch)
    store.rebuild(_orders(spark, [1]).limit(0))
    assert store.orders().count() == 0
    store.update(_orders(spark, [1, 2]))
    assert store.orders().count() == 2


def test_order_table_is_kept_between_calls(spark, scratch):
    for day, months in enumerate(([1, 2], [3])):
        _orders(spark, months).write.parquet(f"{scratch}/{day}/invoice_lines.parquet")
    assert refresh_order_features(spark, f"{scratch}/0", f"{scratch}/store").count() == 2
    assert refresh_order_features(spark, f"{scratch}/1", f"{scratch}/store").count() == 3
