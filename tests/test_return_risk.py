"""Ranking, open orders and the backtest, with few trees."""

import datetime as dt
import random

from pyspark.sql import functions as F
from tillroll.operators.ranking import number_rows
from tillroll.plans.returns import return_within_30d_label


def test_ranks_of_a_whole_table(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice([None, 0.5, 0.5, rng.random()])) for k in range(2000)]
    got = number_rows(spark.createDataFrame(rows, "id int, p double").repartition(7),
                      [F.desc_nulls_last("p"), F.asc("id")]).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.id, r.p) for r in sorted(got, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in got) == list(range(1, 2001))
    assert number_rows(spark.createDataFrame([], "id int"), [F.asc("id")]).count() == 0
