"""Approximate profiles within their bounds, and physical plans that scale."""

import numpy as np
from pyspark.sql import functions as F

from taxilake.operators import profiling
from taxilake.operators.summary import borough_pair_summary
from taxilake.operators.trips import enrich, select_month
from taxilake.plans import jobs
from taxilake.schemas import YELLOW
from taxilake.sources.feeds import read_conformed
from taxilake.sources.zones import borough_lookup, read_zone_text, typed_zones


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_describe_approx_ranks_within_one_percent(spark, sf001):
    approx = {r.column_name: r for r in jobs.describe_columns_approx(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/yellow_trips.parquet").select("trip_distance", "fare_amount")
    for column in ("trip_distance", "fare_amount"):
        values = np.sort(np.array([r[0] for r in raw.select(column).collect() if r[0] is not None]))
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = getattr(approx[column], name)
            low, high = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert low - 0.01 * n <= q * n <= high + 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {(r.table_name, r.column_name): r.distinct_values
           for r in jobs.approx_distinct_per_column(spark, sf001).collect()}
    df = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
    for column, n in exact.items():
        assert abs(got[("yellow_trips", column)] - n) <= 0.05 * n


def test_duration_quantiles_by_borough_ranks(spark, sf001):
    out = jobs.duration_quantiles_by_borough(spark, sf001).where(
        "trip_type = 'yellow-trip-data' AND PUBorough = 'Manhattan'").first()
    durations = np.sort(np.array([r[0] for r in jobs.enriched_trips(spark, sf001).where(
        "trip_type = 'yellow-trip-data' AND PUBorough = 'Manhattan'").select("trip_duration").collect()]))
    n = len(durations)
    assert out.trips == n
    for q, v in ((0.5, out.p50), (0.9, out.p90)):
        low, high = np.searchsorted(durations, v, "left"), np.searchsorted(durations, v, "right")
        assert low - 0.01 * n <= q * n <= high + 0.01 * n


def test_stage_plan_broadcasts_lookup_and_stays_in_the_jvm(spark, sf001):
    lookup = borough_lookup(typed_zones(read_zone_text(spark, f"{sf001}/taxi_zones.parquet")))
    trips = read_conformed(spark, f"{sf001}/yellow_trips.parquet", YELLOW)
    summary = borough_pair_summary(enrich(trips, lookup))
    summary.collect()
    plan = _plan(summary)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan or "partial_sum" in plan


def test_single_month_scan_pushes_the_pickup_range(spark, sf001):
    trips = read_conformed(spark, f"{sf001}/yellow_trips.parquet", YELLOW)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    month = select_month(trips, "yellow-trip-data", "2024", "01")
    plan = _plan(month)
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "LessThan(tpep_pickup_datetime" in plan


def test_columns_of_an_empty_table_are_listed(spark):
    empty = spark.createDataFrame([], "a long, b timestamp_ntz")
    for describe in (profiling.describe_columns, profiling.describe_columns_approx):
        rows = {r.column_name: r for r in describe(empty, ["a", "b"]).collect()}
        assert {c: r["count"] for c, r in rows.items()} == {"a": 0, "b": 0}
        assert rows["a"].p50 is None and rows["b"].max is None
    found = profiling.approx_distinct_per_column({"t": empty}).collect()
    assert {(r.column_name, r.distinct_values) for r in found} == {("a", 0.0), ("b", 0.0)}
