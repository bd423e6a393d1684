import datetime as dt
import random

import pytest

from tests.helpers import same_rows
from tillroll.operators.labels import linked_return_gaps, return_within_horizon

CLEAN_SCHEMA = ("line_id bigint, InvoiceNo string, StockCode string, Description string, "
                "Quantity bigint, InvoiceDate timestamp_ntz, UnitPrice double, CustomerID string, "
                "Country string, IsReturn boolean, TotalPrice double")


def _random_lines(seed=5, n=300):
    rng = random.Random(seed)
    start = dt.datetime(2011, 1, 1)
    rows = []
    for i in range(n):
        ret = rng.random() < 0.35
        inv = ("C" if ret else "") + str(500 + rng.randint(0, 60))
        when = None if rng.random() < 0.05 else start + dt.timedelta(
            days=rng.choice([0, 0, 1, 3, 29, 30, 31, 45, 70, 120]), hours=rng.choice([0, 0, 5]))
        cust = rng.choice(["1", "2", "3", "ANONYMOUS"])
        rows.append((i, inv, rng.choice("AB"), "x", -1 if ret else 1, when, 1.0, cust, "UK", ret,
                     -1.0 if ret else 1.0))
    return rows


def _brute_gaps(rows):
    out = []
    for r in rows:
        if not r[9] or r[7] == "ANONYMOUS" or r[5] is None:
            continue
        sales = [s for s in rows if not s[9] and s[7] == r[7] and s[2] == r[2]
                 and s[5] is not None and s[5] <= r[5]]
        if sales:
            best = sorted(sales, key=lambda s: (-s[5].timestamp(), s[1]))[0]
            gap = (r[5] - best[5]).total_seconds() / 86400
            out.append((r[0], r[1], r[7], r[2], best[1], gap, gap <= 30))
        else:
            out.append((r[0], r[1], r[7], r[2], None, None, False))
    return out


@pytest.mark.parametrize("bucket_days", [1, 7, 30])
def test_linked_gaps_match_brute_force(spark, bucket_days):
    rows = _random_lines()
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    got = linked_return_gaps(df, bucket_days=bucket_days).collect()
    assert same_rows(got, _brute_gaps(rows))


def test_return_label_matches_brute_force(spark):
    rows = _random_lines(seed=9)
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    end = max(r[5] for r in rows if r[5] is not None)
    orders = {}
    for r in rows:
        orders.setdefault((r[1], r[7], r[8]), []).append(r)
    expected = []
    for (inv, cust, ctry), ls in orders.items():
        dates = [r[5] for r in ls if r[5] is not None]
        if any(r[9] for r in ls) or cust == "ANONYMOUS" or not dates:
            continue
        t = max(dates)
        codes = {r[2] for r in ls}
        hit = any(r[9] and r[7] == cust and r[2] in codes and r[5] is not None
                  and t < r[5] <= t + dt.timedelta(days=30) for r in rows)
        expected.append((inv, cust, ctry, t, int(hit), t + dt.timedelta(days=30) > end))
    got = return_within_horizon(df, 30).collect()
    assert same_rows(got, expected)
