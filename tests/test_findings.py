"""Gathering zones against a dense solution, dependent columns against plain counting, bytes read from the trip store."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilake.operators.circulation import gathering_zones
from taxilake.operators import dependencies
from taxilake.operators.dependencies import column_dependencies
from taxilake.plans import jobs
from taxilake.schemas import CONFORMED_SCHEMA
from taxilake.sources.trip_store import read_trip_store, write_trip_store


def long_run_shares(routes: Counter) -> dict[int, tuple[float, float]]:
    zones = sorted({z for pair in routes for z in pair})
    place = {z: i for i, z in enumerate(zones)}
    trips = np.zeros((len(zones), len(zones)))
    for (a, b), n in routes.items():
        trips[place[a], place[b]] = n
    begun = trips.sum(axis=1)
    start = begun / begun.sum()
    wait = np.where(begun > 0, 0.85, 0.0)
    goes = np.divide(trips, begun[:, None], out=np.zeros_like(trips), where=begun[:, None] > 0)
    step = (np.diag(wait) + np.outer(1 - wait, start)) @ goes
    # The shares that one more trip leaves unchanged, with the sum of 1 as a further equation.
    system = np.vstack([step.T - np.eye(len(zones)), np.ones(len(zones))])
    shares = np.linalg.lstsq(system, np.append(np.zeros(len(zones)), 1.0), rcond=None)[0]
    return {z: (start[i], shares[i]) for z, i in place.items()}


def check_shares(found, trips):
    routes = defaultdict(Counter)
    for row in trips.groupBy("trip_type", "PULocationID", "DOLocationID").count().collect():
        routes[row[0]][row[1], row[2]] = row[3]
    wanted = {(feed, zone): shares for feed, own in routes.items() for zone, shares in long_run_shares(own).items()}
    assert {(r.trip_type, r.LocationID) for r in found} == set(wanted) and len(found) == len(wanted)
    for row in found:
        assert (row.start_share, row.cab_share) == pytest.approx(wanted[row.trip_type, row.LocationID], rel=1e-6, abs=1e-13)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gathering_zones_of_the_tables(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_shares(jobs.zones_where_cabs_gather(spark, tables).collect(), jobs.enriched_trips(spark, tables))


def test_gathering_zones_with_dead_ends_and_rings(spark):
    # Feed a: a ring, a dead end and a rare zone; feed b: no trip ends where one starts.
    pairs = [("a", 1, 2)] * 500 + [("a", 2, 1)] * 500 + [("a", 2, 3), ("a", 4, 4), ("a", 1, 4)] + [("b", 1, 2), ("b", 3, 4), ("b", 3, 2)]
    trips = spark.createDataFrame(pairs, "trip_type string, PULocationID int, DOLocationID int")
    zones = spark.createDataFrame([(1, "Queens", "Ring"), (None, "Bronx", "Lost")], "LocationID int, Borough string, Zone string")
    found = gathering_zones(trips, zones).collect()
    check_shares(found, trips)
    assert {(r.Borough, r.Zone) for r in found if r.LocationID == 1} == {("Queens", "Ring")}
    assert {(r.Borough, r.Zone) for r in found if r.LocationID != 1} == {(None, None)}
    assert gathering_zones(trips.where("false"), zones).count() == 0


def rules_by_counting(rows: list[tuple], names: list[str]) -> dict:
    order = sorted(range(len(names)), key=lambda i: names[i])
    found = {}
    for left in [c for size in range(3) for c in combinations(order, size)]:
        sides = [tuple(row[j] for j in left) for row in rows]
        if left and len(set(sides)) * 10 > len(rows):
            continue
        for i in set(order) - set(left):
            most = Counter()
            for (side, _), count in Counter(zip(sides, (row[i] for row in rows))).items():
                most[side] = max(most[side], count)
            kept = sum(most.values())
            smaller = [part for size in range(len(left)) for part in combinations(left, size)]
            if kept * 100 >= len(rows) * 99 and not any((part, i) in found for part in smaller):
                found[left, i] = kept / len(rows)
    return {(*[names[j] for j in left], *[None] * (2 - len(left)), names[i]): share for (left, i), share in found.items()}


def as_rules(found) -> dict:
    return {(r.left_1, r.left_2, r.column_name): r.kept_share for r in found.collect()}


def test_dependent_columns_of_made_up_rows(spark):
    draw = random.Random(8)
    rows = []
    for i in range(3000):
        base, flag, zone = draw.randrange(12), draw.choice(["Y", "N", None]), draw.randrange(9)
        rows.append((base, None if base < 3 else base % 3, flag, zone, f"{flag}{zone}" if draw.random() < 0.995 else "?", i,
                     "x" if draw.random() < 0.992 else "X"))
    names = ["base", "licence.no", "flag", "Zone", "sum of", "id", "constant"]
    table = spark.createDataFrame(rows, ["c0", "c1", "c2", "c3", "c4", "c5", "c6"]).toDF(*names)
    wanted = rules_by_counting(rows, names)
    assert {("base", None, "licence.no"), ("Zone", "flag", "sum of"), (None, None, "constant")} <= set(wanted)
    assert as_rules(column_dependencies(table)) == pytest.approx(wanted)
    assert as_rules(column_dependencies(table.select(*[table[f"`{name}`"] for name in reversed(names)]).repartition(5))) == pytest.approx(wanted)
    assert column_dependencies(table.where("false")).count() == 0


def test_dependent_columns_are_counted_a_few_combinations_at_a_time(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(base := draw.randrange(200), base % 7, draw.randrange(20), f"{base % 5}" if draw.random() < 0.995 else "?") for _ in range(4000)]
    names = ["base", "licence", "zone", "area"]
    passes, tally = [], dependencies._tally

    def watched(table, rules, start, stop):
        passes.append(len(rules) * (stop - start) / dependencies.PARTS)
        return tally(table, rules, start, stop)

    monkeypatch.setattr(dependencies, "_tally", watched)
    monkeypatch.setattr(dependencies, "VALUES_PER_ROW", 2)
    monkeypatch.setattr(dependencies, "VALUES_AT_ONCE", 1)
    before = spark.conf.get(dependencies._CLEANUP, None)
    assert as_rules(column_dependencies(spark.createDataFrame(rows, names))) == pytest.approx(rules_by_counting(rows, names))
    # Three searches take more than three passes, and none counts over two values a row.
    assert len(passes) > 3 and max(passes) <= 2
    assert spark.conf.get(dependencies._CLEANUP, None) == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dependent_columns_of_the_high_volume_feed(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = spark.read.parquet(f"{tables}/fhvhv_trips.parquet")
    assert as_rules(jobs.column_dependencies(spark, tables)) == pytest.approx(rules_by_counting([tuple(r) for r in table.collect()], table.columns))


def test_store_reads_few_files_and_is_replaced(spark, tmp_path):
    draw = random.Random(2)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(20_000):
        # A third of the trips share one zone and time; some lack either.
        hot = i % 3 == 0
        at = start if hot else None if i % 50 == 1 else start + timedelta(minutes=draw.randrange(60 * 24 * 180))
        rows.append(("green-trip-data", "2024", "01", at, at, 1, 7 if hot else None if i % 70 == 1 else draw.randrange(260), 1, 1, 1.0, 1.0, 0.0, 0.0, 2.5))
    trips = spark.createDataFrame(rows, CONFORMED_SCHEMA)
    store = str(tmp_path / "store")
    write_trip_store(trips.limit(10), store)
    write_trip_store(trips, store, rows_per_file=500)
    stored = read_trip_store(spark, store)
    assert stored.schema == trips.schema and stored.count() == 20_000
    assert stored.exceptAll(trips).count() == 0
    sizes = [r[0] for r in stored.groupBy(F.input_file_name()).count().select("count").collect()]
    assert len(sizes) >= 30 and max(sizes) < 2_000
    week = stored.where("PULocationID = 100 AND pickup_datetime >= '2024-03-04' AND pickup_datetime < '2024-03-11'")
    assert 0 < week.select(F.input_file_name()).distinct().count() <= 2
    # By their value ranges, only few files can hold trips of that zone and week.
    ranges = stored.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{c}_{f.__name__}") for c in ("PULocationID", "pickup_datetime") for f in (F.min, F.max)])
    assert ranges.where("PULocationID_min <= 100 AND PULocationID_max >= 100 AND pickup_datetime_min < '2024-03-11' AND pickup_datetime_max >= '2024-03-04'").count() <= 4
