import random

import numpy as np
import pytest

from tillroll.operators.quantiles import exact_percentiles


@pytest.mark.parametrize("accuracy", [4, 10000])
def test_exact_percentiles_match_numpy(spark, accuracy):
    rng = random.Random(11)
    rows = []
    for g in "xyz":
        n = {"x": 1, "y": 2, "z": 301}[g]
        for _ in range(n):
            rows.append((g, float(rng.choice([0.0, 1.5, 2.0, rng.random() * 100]))))
    rows.append(("z", None))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p0": 0.0, "p25": 0.25, "p33": 1 / 3, "p50": 0.5, "p75": 0.75, "p100": 1.0}
    got = {r.g: r for r in exact_percentiles(df, "v", probs, by=["g"], accuracy=accuracy).collect()}
    for g in "xyz":
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert got[g].n == len(vals)
        for name, q in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, q))), (g, name)
    whole = exact_percentiles(df, "v", {"m": 0.5}, accuracy=accuracy).collect()[0]
    vals = [v for _, v in rows if v is not None]
    assert whole.m == pytest.approx(float(np.median(vals)))
