"""Properties of the stage aggregate: exact against a brute force, independent of partitioning."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from taxilake.operators.summary import borough_pair_summary
from taxilake.schemas import ENRICHED_COLUMNS
from taxilake.sources.stage import read_stage, write_stage

BOROUGHS = [None, "Queens", "N/A"]
START = datetime(2024, 1, 1)

money = st.one_of(st.none(), st.integers(-5000, 50000).map(lambda c: c / 100))
trip = st.tuples(
    st.one_of(st.none(), st.integers(0, 2)),          # vendor
    st.integers(-600, 90000),                          # duration seconds
    st.one_of(st.none(), st.integers(0, 6)),          # passengers
    money, money, money, money, money,                 # distance, fare, extra, tip, total
    st.sampled_from(BOROUGHS), st.sampled_from(BOROUGHS),
)


def _rows(trips):
    out = []
    for i, (vendor, secs, pc, dist, fare, extra, tip, total, pu, do) in enumerate(trips):
        pickup = START + timedelta(minutes=i)
        out.append(("yellow-trip-data", "2024", "01", pickup, pickup + timedelta(seconds=secs),
                    vendor, 1, 2, pc, dist, fare, extra, tip, total, secs / 60, pu, do))
    return out


def _round(value: Decimal):
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _brute(trips):
    groups = {}
    for t in trips:
        groups.setdefault((t[8], t[9]), []).append(t)
    out = {}
    for key, items in groups.items():
        def mean(values, unit):
            values = [Decimal(str(v)) for v in values if v is not None]
            return _round(sum(values) / len(values) / unit) if values else None

        def total(values, unit):
            values = [Decimal(str(v)) for v in values if v is not None]
            return _round(sum(values) / unit) if values else None

        out[key] = (
            sum(1 for t in items if t[0] is not None),
            mean([t[3] for t in items], 1), mean([t[1] for t in items], 60),
            mean([t[2] for t in items], 1), mean([t[7] for t in items], 1),
            mean([t[6] for t in items], 1), mean([t[4] for t in items], 1),
            mean([t[5] for t in items], 1),
            total([t[3] for t in items], 1), total([t[1] for t in items], 60),
        )
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(trip, min_size=1, max_size=60))
def test_stage_rows_are_exact_and_partitioning_free(spark, trips):
    schema = ", ".join(f"{c} {t}" for c, t in zip(ENRICHED_COLUMNS, [
        "string", "string", "string", "timestamp_ntz", "timestamp_ntz", "int", "int", "int",
        "bigint", "double", "double", "double", "double", "double", "double", "string", "string"]))
    df = spark.createDataFrame(_rows(trips), schema)
    one = borough_pair_summary(df.repartition(1)).collect()
    many = borough_pair_summary(df.repartition(7)).collect()
    assert sorted(map(str, one)) == sorted(map(str, many))
    want = _brute(trips)
    got = {(r.PUBorough, r.DOBorough): tuple(r)[5:] for r in one}
    assert got == want


def test_stage_reads_prune_partitions(spark, tmp_path):
    rows = spark.createDataFrame(
        [("yellow-trip-data", y, m, "Queens", None, 1) + (None,) * 9
         for y, m in (("2024", "01"), ("2024", "02"), ("2023", "12"))],
        "trip_type string, year string, month string, PUBorough string, DOBorough string, "
        "total_trips bigint, avg_trip_distance double, avg_trip_duration double, "
        "avg_passenger_count double, avg_total_amount double, avg_tip_amount double, "
        "avg_fare_amount double, avg_extra double, total_trip_distance double, "
        "total_trip_duration double")
    root = str(tmp_path / "stage")
    write_stage(rows, root)
    month = read_stage(spark, root).where("year = '2024' AND month = '01'")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan
    assert month.count() == 1
