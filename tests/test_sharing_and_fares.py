"""Shared cabs and published counts against plain counting, expected fares against a known meter; all rows are made up."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta
from statistics import median

import pytest

from taxilake.operators import pooling
from taxilake.operators.fares import expected_fares
from taxilake.operators.pooling import poolable_trips
from taxilake.operators.release import releasable_counts
from taxilake.plans import jobs
from taxilake.schemas import CONFORMED_SCHEMA

START = datetime(2024, 1, 1)
BOROUGHS = {1: "Queens", 2: "Queens", 3: "Bronx"}


def trip(at, pickup=1, dropoff=2, minutes=9, feed="yellow-trip-data", month="01", miles=1.0, fare=5.0):
    return (feed, "2024", month, at, at + timedelta(minutes=minutes), 1, pickup, dropoff, 1, miles, fare, 0.0, 0.0, fare)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(list(BOROUGHS.items()), "LocationID int, Borough string")


def most_pairs(times: list[datetime]) -> int:
    """The most pairs at most five minutes apart, trying for each trip both to leave it alone and every partner."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    partners = [i for i, t in enumerate(rest) if abs(t - first) <= timedelta(minutes=5)]
    return max([most_pairs(rest)] + [1 + most_pairs(rest[:i] + rest[i + 1 :]) for i in partners])


def test_shared_cabs_equal_the_best_pairing(spark, lookup):
    draw = random.Random(4)
    rows, wanted = [], {}
    for i, feed in enumerate([f"feed-{n}" for n in range(12)]):
        # Times around full hours, some equal, some a microsecond too far apart.
        times = [START + timedelta(hours=i, minutes=draw.choice([-6, -5, -1, 0, 4, 5, 9, 14]), microseconds=draw.choice([0, 0, 1])) for _ in range(8)]
        trips = [trip(t, minutes=9 + n, feed=feed) for n, t in enumerate(times)]
        rows += trips + trips[:3]
        wanted[feed] = (8, most_pairs(times))
    rows += [trip(START + timedelta(minutes=m), 3, 9, feed="gap") for m in (0, 4, 8)]
    found = poolable_trips(spark.createDataFrame(rows, CONFORMED_SCHEMA), lookup).collect()
    assert {r.trip_type: (r.trips, r.saved_trips) for r in found} == wanted | {"gap": (3, 1)}
    assert {(r.PUBorough, r.DOBorough) for r in found if r.trip_type == "gap"} == {("Bronx", None)}
    assert all(r.saved_share == r.saved_trips / r.trips for r in found)


def test_a_busy_route_is_split_by_hour(spark, lookup):
    rows = [trip(START + timedelta(minutes=5 * i)) for i in range(1001)]
    (row,) = poolable_trips(spark.createDataFrame(rows, CONFORMED_SCHEMA), lookup).collect()
    assert (row.trips, row.saved_trips) == (1001, 500)


def test_more_trips_take_more_tasks(spark, lookup, monkeypatch):
    monkeypatch.setattr(pooling, "TASK_TRIPS", 10)
    rows = [trip(START + timedelta(minutes=5 * i)) for i in range(1001)]
    found = poolable_trips(spark.createDataFrame(rows, CONFORMED_SCHEMA), lookup)
    assert found._jdf.queryExecution().toString().count(", 101), REPARTITION_BY_NUM") >= 2
    assert [(r.trips, r.saved_trips) for r in found.collect()] == [(1001, 500)]


def test_published_counts_hide_small_groups(spark, lookup):
    def group(n, pickup, dropoff, month="01"):
        return [trip(START + timedelta(minutes=i), pickup, dropoff, month=month) for i in range(n)]

    rows = group(10, 1, 1) * 2 + group(9, 1, 2) + group(4, 1, 3) + group(6, 2, 3) + group(9, 3, 3) + group(5, 7, 8) + group(5, 8, 8) + group(9, 1, 1, "02")
    rows += group(1, 2, 1)
    found = releasable_counts(spark.createDataFrame(rows, CONFORMED_SCHEMA), lookup).collect()
    assert Counter((r.month, r.level, r.PULocationID, r.DOLocationID, r.PUBorough, r.DOBorough, r.trips) for r in found) == Counter([
        ("01", "zones", 1, 1, "Queens", "Queens", 10), ("01", "boroughs", None, None, "Queens", "Queens", 10),
        ("01", "boroughs", None, None, "Queens", "Bronx", 10), ("01", "boroughs", None, None, None, None, 10)])


def metered(spark, newest_fare=None, months=("01", "02", "03")):
    draw = random.Random(5)
    rows = []
    for month in months:
        for feed, base in (("yellow-trip-data", 3.0), ("green-trip-data", 4.0)):
            for i in range(600):
                miles, minutes = round(draw.uniform(0, 20), 2), draw.randrange(1, 60)
                fare = round(base + 2.5 * miles + 0.5 * minutes, 2)
                # One trip in ten is misbilled, and some records are absurd.
                fare = draw.choice([-fare, 900.0, 0.0, float("nan")]) if i % 10 == 0 else fare
                fare = newest_fare if newest_fare is not None and month == months[-1] else fare
                distance = None if i % 97 == 1 else 250_000.0 if i % 97 == 2 else miles
                rows.append(trip(START + timedelta(minutes=i), minutes=minutes, feed=feed, month=month, miles=distance, fare=fare))
    trips = spark.createDataFrame(rows, CONFORMED_SCHEMA)
    return trips.selectExpr("*", "timestampdiff(SECOND, pickup_datetime, dropoff_datetime) / 60D AS trip_duration")


def test_expected_fares_find_the_meter(spark):
    trips = metered(spark)
    found = expected_fares(trips).collect()
    assert len(found) == trips.where("month = '03' AND trip_distance IS NOT NULL").count()
    for row in found:
        if row.trip_distance < 100:
            base = 3.0 if row.trip_type.startswith("yellow") else 4.0
            assert row.expected_fare == pytest.approx(base + 2.5 * row.trip_distance + 0.5 * row.trip_duration, abs=0.3)
    assert all(r.expected_fare is not None for r in found)
    other = expected_fares(metered(spark, newest_fare=1.0)).collect()
    assert sorted(r[:7] + r[8:] for r in other) == sorted(r[:7] + r[8:] for r in found)
    assert expected_fares(metered(spark, months=("01",))).count() == 0
    assert expected_fares(trips.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_fares_beat_one_fare_for_all(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    trips = jobs.enriched_trips(spark, tables).where("trip_type IN ('yellow-trip-data', 'green-trip-data')").select(
        "trip_type", "year", "month", "trip_distance", "fare_amount").collect()
    found = jobs.fare_estimates(spark, tables).collect()
    for feed in {r.trip_type for r in trips}:
        own = [r for r in trips if r.trip_type == feed]
        newest = max((r.year, r.month) for r in own)
        same = median(r.fare_amount for r in own if (r.year, r.month) < newest and (r.fare_amount or 0) > 0)
        rows = [r for r in found if r.trip_type == feed]
        assert len(rows) == sum((r.year, r.month) == newest and r.trip_distance is not None for r in own)
        charged = [r for r in rows if (r.fare_amount or 0) > 0]
        assert median(abs(r.expected_fare - r.fare_amount) for r in charged) * 4 <= median(abs(same - r.fare_amount) for r in charged)
