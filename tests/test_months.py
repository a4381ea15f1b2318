"""Month comparisons, range counts, refund tracing and feed silences on rows made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from taxilake.operators import shift
from taxilake.operators.distinct_ranges import distinct_by_range, month_summaries
from taxilake.operators.revenue import match_refunds, trace_refunds
from taxilake.schemas import ARRIVALS_SCHEMA, CONFORMED_SCHEMA
from taxilake.streaming.silences import start_silence_watch

START = datetime(2024, 1, 1)


def trip(month, distance=None, pickup=START, pu=1, do=1):
    return ("green-trip-data", month[:4], month[5:], pickup, pickup + timedelta(minutes=5), 1, pu, do, None, distance, None, None, None, None)


def test_largest_gap_between_months(spark, monkeypatch):
    draw = random.Random(3)
    values = {"2023-12": [round(draw.gauss(5, 3), 2) for _ in range(400)], "2024-01": [round(draw.gauss(6, 3), 2) for _ in range(300)],
              "2024-03": [1.0], "2024-04": [2.0, None]}
    trips = spark.createDataFrame([trip(m, v) for m, own in values.items() for v in own], CONFORMED_SCHEMA)
    for size in (4096, 7):
        monkeypatch.setattr(shift, "RANGE_VALUES", size)
        found = {f"{r.year}-{r.month}": r for r in shift.monthly_shift(trips).where("column_name = 'trip_distance'").collect()}
        assert set(found) == {"2024-01", "2024-04"}
        a, b = values["2023-12"], values["2024-01"]
        gaps = {x: abs(sum(v <= x for v in a) * len(b) - sum(v <= x for v in b) * len(a)) for x in a + b}
        top = max(gaps.values())
        row = found["2024-01"]
        assert row.gap == pytest.approx(top / len(a) / len(b)) and row.gap_value == min(x for x, g in gaps.items() if g == top)
        assert (found["2024-04"].gap, found["2024-04"].gap_value, found["2024-04"].values_now) == (1.0, 1.0, 1)


def test_range_counts_stay_within_five_percent(spark):
    months = ["2023-11", "2023-12", "2024-01"]
    # Each month shares two thirds of its 30,000 trips with the next; null zones are routes of their own.
    rows = spark.range(3).select(F.col("id").alias("m"), F.explode(F.sequence(F.lit(0), F.lit(29_999))).alias("i")).select(
        F.lit("green-trip-data").alias("trip_type"), F.element_at(F.array(*map(F.lit, months)), F.col("m").cast("int") + 1).alias("key"),
        (F.col("m") * 10_000 + F.col("i")).alias("n"))
    at = F.lit(START).cast("timestamp_ntz") + F.make_interval(secs=F.col("n"))
    zone = F.when(F.col("n") % 3 != 0, F.lit(1))
    trips = rows.select("trip_type", F.substring("key", 1, 4).alias("year"), F.substring("key", 6, 2).alias("month"), at.alias("pickup_datetime"),
                        at.alias("dropoff_datetime"), zone.alias("PULocationID"), F.when(F.col("n") % 3 != 1, F.lit(1)).alias("DOLocationID"))
    for copies in (trips, trips.unionByName(trips)):
        found = {(r.from_month, r.to_month): r for r in distinct_by_range(month_summaries(copies)).collect()}
        assert len(found) == 6
        for (first, last), row in found.items():
            span = months.index(last) - months.index(first)
            assert row.raw_rows == 30_000 * (span + 1) * (copies.count() // 90_000)
            assert row.distinct_trips == pytest.approx(30_000 + 10_000 * span, rel=0.05) and row.distinct_routes == 3


def test_refunds_find_the_latest_fitting_charge(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(700):
        # Most trips share one route; gaps between them run from seconds to years.
        at = START + timedelta(seconds=draw.choice([1, 60, 3600, 86_400, 2_600_000, 40_000_000]) * draw.randrange(5))
        cents = draw.randrange(1, 40) * (1 if draw.random() < 0.6 else -1)
        rows.append((draw.choice([1, 1, 1, 2, None]), at if draw.random() < 0.97 else None, at, 7, draw.choice([8, 8, None]), cents / 100))
    columns = "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, total_amount double"
    found = trace_refunds(match_refunds(spark.createDataFrame(rows, columns))).collect()
    left = sorted(rows, key=str)
    for row in [r for r in left if r[5] < 0]:
        if (*row[:5], -row[5]) in left:
            left.remove(row)
            left.remove((*row[:5], -row[5]))
    wanted = []
    for v, at, _, pu, do, amount in [r for r in left if r[5] < 0]:
        fits = [(r[1], -r[5]) for r in left if r[5] >= -amount and at and r[1] and r[1] < at and None not in (v, do) and (r[0], r[3], r[4]) == (v, pu, do)]
        charge = max(fits, default=(None, None))
        wanted.append((v, pu, do, at, -amount, charge[0], -charge[1] if fits else None))
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, wanted))
    assert any(w[5] for w in wanted)


def test_refunds_meet_no_other_rows_in_joins(spark):
    columns = "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, total_amount double"
    # A charge every 17 seconds of two days, and at each tenth a refund that only the very first is high enough for.
    times = [START + timedelta(seconds=17 * i) for i in range(10_000)]
    rows = [(1, t, t, 7, 8, 9.0 if i else 50.0) for i, t in enumerate(times)] + [(1, t, t, 7, 8, -20.0) for t in times[10::10]]
    found = trace_refunds(match_refunds(spark.createDataFrame(rows, columns)))
    assert "Join" not in found._jdf.queryExecution().toString()
    assert {(r.charge_pickup, r.charge_amount) for r in found.collect()} == {(START, 50.0)} and found.count() == 999


def test_silences_survive_restart_and_late_notices(spark, tmp_path):
    folder, out = str(tmp_path / "notices"), tmp_path / "out"

    def deliver(*notices):
        rows = [(f"m{i}{day}", START + timedelta(days=day), "created", "b", key, 1, f"s{day}{key}") for i, (day, key) in enumerate(notices)]
        spark.createDataFrame(rows, ARRIVALS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(ARRIVALS_SCHEMA).parquet(folder)
        start_silence_watch(stream, f"{out}/bursts", f"{out}/alerts", f"{out}/checkpoint").awaitTermination()
        bursts = spark.read.parquet(f"{out}/bursts").orderBy("burst_start").collect()
        return [(r.uploads, r.silent_days, r.resumed, r.overdue) for r in bursts], spark.read.parquet(f"{out}/alerts").count()

    key = "raw/green-trip-data/year%3D2024/month%3D01/f.parquet"
    assert deliver((0, key), (6, key), (50, "zones.csv")) == ([(2, 44.0, False, True)], 1)
    assert deliver((60, key)) == ([(2, 54.0, True, True), (1, 0.0, False, False)], 1)
    # A late notice closes the gap of a week; the alert stays the only one.
    assert deliver((30, key), (12.5, key)) == ([(3, 17.5, True, False), (1, 30.0, True, False), (1, 0.0, False, False)], 1)
