"""Exact quantiles against a brute-force sort, in one range and in many."""

import random

import numpy as np
import pytest

from taxilake.operators.quantiles import exact_quantiles


def _brute(values, q):
    v = np.sort(np.array([x for x in values if x is not None], dtype=float))
    return float(np.quantile(v, q, method="linear")) if len(v) else None


@pytest.fixture(params=["true", "false"])
def merged_ranges(spark, request):
    """Whether small ranges are merged into one task or stay apart."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_matches_sorting(spark, merged_ranges):
    rng = random.Random(7)
    rows = []
    for key, n in (("big", 5000), ("small", 4), ("one", 1), ("ties", 300), ("one value in most rows", 3000)):
        for _ in range(n):
            if key == "ties":
                value = float(rng.choice([1, 2, 2, 3]))
            elif key.startswith("one value"):
                value = rng.choice([0.0] * 20 + [rng.uniform(-9, 9)])
            else:
                value = rng.choice([None, rng.uniform(-1e6, 1e6), float(rng.randint(0, 9))])
            rows.append((key, value))
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "k string, value double")
    qs = (0.0, 0.25, 0.5, 0.9, 1.0)
    out = {r.k: r for r in exact_quantiles(df, ["k"], qs, [f"q{i}" for i in range(len(qs))]).collect()}
    for key in ("big", "small", "one", "ties", "one value in most rows"):
        values = [v for k, v in rows if k == key]
        for i, q in enumerate(qs):
            assert out[key][f"q{i}"] == pytest.approx(_brute(values, q), rel=1e-12, abs=1e-9)
    assert out["empty"]["q0"] is None


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([("k", float(x)) for x in (4, 1, 3, 2)], "k string, value double")
    row = exact_quantiles(df, ["k"], (0.25, 0.5, 0.75), ["a", "b", "c"]).first()
    assert (row.a, row.b, row.c) == (1.75, 2.5, 3.25)
