"""The monthly load's trip steps and stage aggregate on hand-made edge cases."""

from pyspark.sql import functions as F

from taxilake.operators import reports
from taxilake.operators.quality import trip_checks, verification_status, verify
from taxilake.operators.summary import borough_pair_summary
from taxilake.operators.trips import enrich, filter_period
from taxilake.schemas import STAGE_COLUMNS
from taxilake.sources.zones import borough_lookup, typed_zones
from tests.fixtures import edge_trips, edge_zones


def _enriched(spark):
    return enrich(edge_trips(spark), borough_lookup(typed_zones(edge_zones(spark))))


def test_period_rule_takes_year_from_pickup_and_month_from_dropoff(spark):
    kept = filter_period(edge_trips(spark)).collect()
    assert len(kept) == 6
    pickups = {str(r.pickup_datetime) for r in kept}
    assert "2024-01-31 23:55:00" not in pickups
    assert "2023-12-31 23:55:00" not in pickups
    assert "2024-02-01 00:01:00" in pickups


def test_enriched_rows_and_durations(spark):
    rows = _enriched(spark).orderBy("pickup_datetime", "VendorID").collect()
    assert len(rows) == 5
    by_pickup = {str(r.pickup_datetime): r for r in rows}
    assert by_pickup["2024-02-01 00:01:00"].trip_duration == -2.0
    assert by_pickup["2024-01-05 11:00:00"].trip_duration == 20.5
    unknown = by_pickup["2024-01-07 08:00:00"]
    assert unknown.PUBorough is None and unknown.DOBorough == "N/A"


def test_fractions_of_a_second_do_not_count(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-05 10:00:00.9' AS p, "
                   "TIMESTAMP_NTZ'2024-01-05 10:00:01.1' AS d")
    from taxilake.functions.time import duration_seconds
    assert df.select(duration_seconds(F.col("p"), F.col("d"))).first()[0] == 1


def test_stage_rows(spark):
    stage = {(r.PUBorough, r.DOBorough): r for r in borough_pair_summary(_enriched(spark)).collect()}
    assert set(stage) == {("Manhattan", "Queens"), ("Queens", "Manhattan"), (None, "N/A")}
    mq = stage[("Manhattan", "Queens")]
    # A NULL vendor is summed but not counted; 1.005 rounds half away from zero.
    assert (mq.total_trips, mq.avg_trip_distance, mq.avg_trip_duration, mq.avg_total_amount,
            mq.total_trip_distance, mq.total_trip_duration) == (1, 1.01, 15.25, 16.25, 2.01, 30.5)
    assert mq.avg_passenger_count == 1.0
    qm = stage[("Queens", "Manhattan")]
    assert (qm.total_trips, qm.avg_trip_distance, qm.avg_trip_duration, qm.avg_total_amount) == (
        1, 0.5, -2.0, -5.0)
    nn = stage[(None, "N/A")]
    assert (nn.total_trips, nn.avg_trip_distance, nn.total_trip_distance, nn.total_trip_duration) == (
        2, 4.0, 8.0, 60.0)


def test_reports_on_edge_stage(spark):
    stage = borough_pair_summary(_enriched(spark)).select(*STAGE_COLUMNS)
    r1 = [tuple(r) for r in reports.avg_distance_by_pickup_borough(stage).collect()]
    assert r1 == [(None, 4.0), ("Manhattan", 2.01), ("Queens", 0.5)]
    r2 = [tuple(r) for r in reports.avg_duration_by_dropoff_borough(stage).collect()]
    assert r2 == [("Queens", 30.5), ("N/A", 30.0), ("Manhattan", -2.0)]
    r3 = [tuple(r) for r in reports.trips_by_borough_and_month(stage).collect()]
    assert r3 == [(None, "2024-01", 2), ("Manhattan", "2024-01", 1), ("Queens", "2024-01", 1)]
    assert reports.revenue_per_trip_by_route(stage).count() == 0


def test_revenue_threshold_is_strict(spark):
    from taxilake.schemas import STAGE_SCHEMA
    month = ["yellow-trip-data", "2024", "01"]
    rows = [
        tuple(month + ["Manhattan", "Queens", 100, 1.0, 1.0, 1.0, 12.5] + [None] * 5),
        tuple(month + ["Queens", "Queens", 101, 1.0, 1.0, 1.0, 10.0] + [None] * 5),
    ]
    stage = spark.createDataFrame(rows, STAGE_SCHEMA)
    out = [tuple(r) for r in reports.revenue_per_trip_by_route(stage).collect()]
    assert out == [("yellow-trip-data", "Queens", "Queens", 10.0)]


def test_trip_checks_on_edge_rows(spark):
    results = verify(_enriched(spark), trip_checks(), by=("trip_type", "year", "month"))
    metrics = {r.constraint: r.metric for r in results.collect()}
    assert metrics["Completeness(pickup_datetime)"] == 1.0
    assert metrics["ContainedIn(PUBorough)"] == 1.0
    assert metrics["ContainedIn(DOBorough)"] == 0.6
    assert metrics["Uniqueness(pickup_datetime,dropoff_datetime,PULocationID,DOLocationID)"] == 0.6
    status = verification_status(results).first()
    assert (status.status, status.passed) == ("Warning", False)


def test_check_results_from_partials_equal_generic_verify(spark, sf001):
    from taxilake.operators.trip_quality import trip_check_results, trip_partials
    from taxilake.operators.trips import feed_months
    from taxilake.sources.feeds import feed_paths, read_all_conformed
    from taxilake.sources.zones import read_zone_text

    conformed = read_all_conformed(spark, feed_paths(sf001))
    lookup = borough_lookup(typed_zones(read_zone_text(spark, f"{sf001}/taxi_zones.parquet")))
    enriched = enrich(conformed, lookup)
    groups = feed_months(conformed).unionByName(
        spark.createDataFrame([("green-trip-data", "2030", "01")], "trip_type string, year string, month string"))
    generic = verify(enriched, trip_checks(), by=("trip_type", "year", "month"), groups=groups)
    fast = trip_check_results(trip_partials(enriched), enriched, groups)
    assert fast.exceptAll(generic).count() == 0
    assert generic.exceptAll(fast).count() == 0
    assert fast.count() == 7 * groups.count()


def test_compare_with_history_kinds(spark):
    from taxilake.plans.monthly import compare_with_history
    from taxilake.schemas import STAGE_SCHEMA

    def row(month, pu, trips, amount):
        return ("yellow-trip-data", "2024", month, pu, None, trips, 1.0, 1.0, 1.0, amount) + (None,) * 5

    history = spark.createDataFrame([row("01", "Queens", 5, 10.0), row("01", "Bronx", 2, 9.0),
                                     row("01", None, 1, 8.0), row("02", "Queens", 7, 7.0)], STAGE_SCHEMA)
    fresh = spark.createDataFrame([row("01", "Queens", 6, 10.0), row("01", None, 1, 8.0),
                                   row("01", "EWR", 3, 5.0)], STAGE_SCHEMA)
    got = {(r.month, r.PUBorough): r.change for r in compare_with_history(history, fresh, fresh.select("trip_type", "year", "month").distinct()).collect()}
    assert got == {("01", "Queens"): "changed", ("01", "Bronx"): "dropped",
                   ("01", None): "same", ("01", "EWR"): "new"}
