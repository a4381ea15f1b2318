"""Raw files of several layouts in one month, and the stage kept from totals per file; files are made up for the tests."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from taxilake.operators.reports import trips_by_borough_and_month
from taxilake.plans.file_totals import file_totals, update_stage
from taxilake.plans.monthly import backfill, fresh_stage, lake_for_files, merge_history, raw_trips, run_month, zone_lookup
from taxilake.schemas import CONFORMED_SCHEMA, STAGE_SCHEMA, YELLOW
from taxilake.sources.stage import read_stage, write_stage

JANUARY = "raw/yellow-trip-data/year=2024/month=01"
FEBRUARY = "raw/yellow-trip-data/year=2024/month=02"
TIME = "2024-04-02T06:00:00Z"


def write_file(trips, root, key):
    trips.drop("object_key").coalesce(1).write.mode("overwrite").parquet(f"{root}/{key}")


def other_layout(trips):
    """The same trips as another writer stores them: other types, order and case, one more column."""
    return trips.select(
        F.lit(1.25).alias("zone_entry_fee"), F.col("passenger_count").cast("double"), F.col("VendorID").cast("long").alias("vendorid"),
        *[F.col(c).cast("long").alias(c.upper()) for c in ("PULocationID", "DOLocationID")],
        *[c for c in trips.columns if c not in ("passenger_count", "VendorID", "PULocationID", "DOLocationID", "Airport_fee")])


def rows_of(frame):
    return sorted(map(str, frame.collect()))


@pytest.fixture()
def yellow(spark, sf001):
    return spark.read.parquet(f"{sf001}/yellow_trips.parquet").where(F.col("object_key").contains("month=01")).limit(3000).cache()


def lake_of(tmp_path, sf001, name="out"):
    return lake_for_files(str(tmp_path / "lake"), f"{sf001}/taxi_zones.parquet", str(tmp_path / name), feeds=[YELLOW])


def test_layouts_of_one_month_load_together(spark, sf001, yellow, tmp_path):
    part = F.xxhash64(F.struct(*yellow.columns)) % 3
    stages = []
    for turn in range(2):
        # The second time, the rows of each layout change places.
        root = str(tmp_path / "lake")
        write_file(yellow.where(part == turn), root, f"{JANUARY}/a.parquet")
        write_file(other_layout(yellow.where(part != turn)), root, f"{JANUARY}/b.parquet")
        lake = lake_of(tmp_path, sf001, f"out{turn}")
        assert run_month(spark, lake, "yellow-trip-data", "2024", "01", "r", TIME).counts["raw_rows"] == yellow.count()
        stages.append(rows_of(read_stage(spark, lake.stage)))
    assert stages[0] == stages[1] and stages[0]


def test_fractional_passenger_counts_are_kept(spark, sf001, yellow, tmp_path):
    write_file(yellow.withColumn("passenger_count", F.lit(1.5)), str(tmp_path / "lake"), f"{JANUARY}/a.parquet")
    lake = lake_of(tmp_path, sf001)
    run_month(spark, lake, "yellow-trip-data", "2024", "01", "r", TIME)
    assert {r[0] for r in read_stage(spark, lake.stage).select("avg_passenger_count").distinct().collect()} == {1.5}


def test_file_without_required_column_fails_and_is_named(spark, sf001, yellow, tmp_path):
    root = str(tmp_path / "lake")
    write_file(yellow, root, f"{JANUARY}/whole.parquet")
    write_file(yellow.drop("PULocationID"), root, f"{JANUARY}/broken.parquet")
    with pytest.raises(ValueError, match=r"broken\.parquet.*PULocationID"):
        run_month(spark, lake_of(tmp_path, sf001), "yellow-trip-data", "2024", "01", "r", TIME)
    assert not os.path.exists(tmp_path / "out" / "stage")


def test_only_changed_files_are_read_again(spark, sf001, yellow, tmp_path):
    root, store = str(tmp_path / "lake"), str(tmp_path / "totals")
    half = F.xxhash64("tpep_pickup_datetime", "total_amount") % 2
    later = yellow.withColumns({c: F.col(c) + F.expr("INTERVAL 31 DAYS") for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")})
    write_file(yellow.where(half == 0), root, f"{JANUARY}/a.parquet")
    write_file(other_layout(yellow.where(half != 0)), root, f"{JANUARY}/b.parquet")
    write_file(later, root, f"{FEBRUARY}/c.parquet")
    lake, plain = lake_of(tmp_path, sf001), lake_of(tmp_path, sf001, "plain")

    def same_as_backfill():
        backfill(spark, plain, "r", TIME)
        return rows_of(read_stage(spark, lake.stage)) == rows_of(read_stage(spark, plain.stage))

    assert len(update_stage(spark, lake, store).read) == 3 and same_as_backfill()
    again = update_stage(spark, lake, store)
    assert (again.read, again.removed, again.months) == ([], [], []) and same_as_backfill()

    write_file(yellow.where(half == 0).limit(100), root, f"{JANUARY}/a.parquet")
    changed = update_stage(spark, lake, store)
    assert changed.read and all(f"{JANUARY}/a.parquet" in key for key in changed.read)
    assert changed.months == [("yellow-trip-data", "2024", "01")] and same_as_backfill()

    # A removed file, as a lake shows it: its folder holds no Parquet file any more.
    for name in os.listdir(f"{root}/{FEBRUARY}/c.parquet"):
        os.rename(f"{root}/{FEBRUARY}/c.parquet/{name}", tmp_path / name)
    gone = update_stage(spark, lake, store)
    assert not gone.read and len(gone.removed) == 1 and gone.months == [("yellow-trip-data", "2024", "02")]
    assert read_stage(spark, lake.stage).where("month = '02'").isEmpty()
    assert file_totals(spark, store).where(F.col("object_key").contains("month=02")).isEmpty()
    kept = file_totals(spark, store).agg(F.sum("kept_rows")).first()[0]
    assert kept == raw_trips(spark, lake).where("month(dropoff_datetime) = 1 AND year(pickup_datetime) = 2024 AND "
                                                "PULocationID IS NOT NULL AND DOLocationID IS NOT NULL").count()


def test_emptied_month_leaves_the_history_in_load_and_reports(spark, sf001, tmp_path):
    # The raw file of December names a month that the history holds, but all its trips are misfiled.
    late = datetime(2024, 6, 1, 10)
    trips = spark.createDataFrame([("yellow-trip-data", "2023", "12", late, late, 1, 1, 1, 1, 1.0, 1.0, 1.0, 1.0, 1.0)], CONFORMED_SCHEMA)
    old = [("yellow-trip-data", "2023", m, "Queens", "Queens", 5, *[1.0] * 9) for m in ("11", "12")]
    history = spark.createDataFrame(old, STAGE_SCHEMA)
    merged = merge_history(history, *fresh_stage(spark, trips, zone_lookup(spark, lake_of(tmp_path, sf001))))
    assert [r.month for r in merged.collect()] == ["11"]
    assert [r.year_month for r in trips_by_borough_and_month(merged).collect()] == ["2023-11"]

    lake = lake_of(tmp_path, sf001)
    write_stage(history, lake.stage)
    raw = trips.select("VendorID", F.col("pickup_datetime").alias("tpep_pickup_datetime"), F.col("dropoff_datetime").alias("tpep_dropoff_datetime"),
                       *CONFORMED_SCHEMA.fieldNames()[6:])
    write_file(raw, str(tmp_path / "lake"), "raw/yellow-trip-data/year=2023/month=12/late.parquet")
    backfill(spark, lake, "r", TIME)
    assert rows_of(read_stage(spark, lake.stage)) == rows_of(merged)
