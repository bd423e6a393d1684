"""Returned units against taking them off a pile one by one."""

import datetime as dt
import random

import pytest

from tests.test_labels import CLEAN_SCHEMA
from tillroll.operators.baskets import products_bought_together
from tillroll.operators.settlement import settle_returned_units


def made_up_lines(seed):
    rng, rows = random.Random(seed), []
    for k in rng.sample(range(1000), 400):
        back = rng.random() < 0.45
        when = dt.datetime(2011, 1, 1) + dt.timedelta(days=rng.randint(0, 40), hours=rng.choice([0, 0, 9]))
        units = rng.choice([0, 1, 2, 5, 30]) * (-1 if back else 1)
        rows.append((k, f"{'C' if back else ''}{k % 90}", rng.choice("AB"), "x", units, None if k % 50 == 0 else when, 2.0,
                     rng.choice(["1", "2", "ANONYMOUS"]), "UK", back, 2.0 * units))
    return rows


def piled(rows):
    left, uncovered = {r[0]: r[4] for r in rows if not r[9] and r[4] > 0 and r[5] and r[7] != "ANONYMOUS"}, {}
    for back in sorted((r for r in rows if r[9] and r[4] < 0 and r[5] and r[7] != "ANONYMOUS"), key=lambda r: (r[5], r[0])):
        units = -back[4]
        sales = [r for r in rows if r[0] in left and (r[2], r[7]) == (back[2], back[7]) and r[5] <= back[5]]
        for sale in sorted(sales, key=lambda r: (r[5], r[0]), reverse=True):
            taken = min(units, left[sale[0]])
            left[sale[0]] -= taken
            units -= taken
        if units:
            uncovered[back[0]] = units
    return left, uncovered


@pytest.mark.parametrize("seed,days", [(1, 7), (2, 1), (3, 1000)])
def test_settlement(spark, seed, days):
    rows = made_up_lines(seed)
    settled, uncovered = settle_returned_units(spark.createDataFrame(rows, CLEAN_SCHEMA), days)
    left, without = piled(rows)
    assert {r.line_id: r.Quantity - r.ReturnedUnits for r in settled.collect()} == left
    assert all(r.KeptValue == 2.0 * left[r.line_id] for r in settled.collect())
    assert {r.line_id: r.UncoveredUnits for r in uncovered.collect()} == without and without


def test_pairs_of_split_baskets(spark):
    """Pairs don't depend on how many products a row pairs."""
    rng = random.Random(7)
    rows = [(n, str(n % 40), f"P{rng.randint(0, 30)}", "x", 1, None, 1.0, "1", "UK", False, 1.0) for n in range(900)]
    lines = spark.createDataFrame(rows, CLEAN_SCHEMA)
    whole = sorted(map(tuple, products_bought_together(lines, 20).collect()))
    assert whole and whole == sorted(map(tuple, products_bought_together(lines, 20, row_products=3).collect()))
