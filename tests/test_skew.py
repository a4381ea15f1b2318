"""A hot zone and a hot trip key holding a third of the rows give exact results."""

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from taxilake.operators.diagnostics import duplicate_trip_keys
from taxilake.operators.quality import constraint_rows, uniqueness
from taxilake.operators.summary import borough_pair_summary
from taxilake.operators.trips import enrich
from taxilake.schemas import CONFORMED_SCHEMA, TRIP_KEY
from taxilake.sources.zones import borough_lookup, typed_zones
from tests.fixtures import edge_zones


def _trips(spark, n=9000):
    start = datetime(2024, 1, 3, 8, 0)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # The hot key: one repeated trip in the hot zone.
            pickup, zone = start, 1
        else:
            pickup, zone = start + timedelta(seconds=i), 1 + i % 3
        rows.append(("yellow-trip-data", "2024", "01", pickup, pickup + timedelta(minutes=9),
                     1, zone, 2, 1, 1.25, 9.5, 0.5, 1.0, 11.0))
    return spark.createDataFrame(rows, CONFORMED_SCHEMA).repartition(8)


def test_hot_groups_are_exact(spark):
    trips = _trips(spark)
    frame = pd.DataFrame(trips.collect(), columns=trips.columns)
    lookup = borough_lookup(typed_zones(edge_zones(spark)))
    stage = {(r.PUBorough, r.DOBorough): r.total_trips
             for r in borough_pair_summary(enrich(trips, lookup)).collect()}
    names = {1: "Manhattan", 2: "Queens", 3: "N/A"}
    want = frame.groupby(frame.PULocationID.map(names)).size().to_dict()
    assert {pu: n for (pu, _), n in stage.items()} == want

    copies = duplicate_trip_keys(trips).collect()
    assert [r.copies for r in copies] == [3000]
    metric = constraint_rows(trips, [uniqueness(TRIP_KEY)]).first().metric
    assert metric == 6000 / 9000


def test_hot_groups_aggregate_before_the_shuffle(spark):
    trips = _trips(spark, 900)
    plan = duplicate_trip_keys(trips).withColumn("x", F.lit(1))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in text
