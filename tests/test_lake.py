"""Lake behaviour of the monthly load: reruns, untouched partitions, emptied months, outputs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from taxilake.plans.monthly import TripLake, backfill, lake_for, run_month
from taxilake.schemas import FEEDS, YELLOW
from taxilake.sources.stage import read_stage
from taxilake.sources.validation_io import read_validation_log


@pytest.fixture()
def lake(spark, sf001):
    out = tempfile.mkdtemp(prefix="taxilake-lake-")
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    # A second raw file for 2024-01: copies of some January rows under another key.
    extra = (yellow.where(F.col("object_key").contains("year=2024/month=01"))
             .limit(500).withColumn("object_key", F.lit(
                 "raw/yellow-trip-data/year=2024/month=01/yellow_tripdata_2024-01-extra.parquet")))
    yellow.unionByName(extra).write.parquet(f"{out}/yellow_trips.parquet")
    return TripLake(feeds={YELLOW: f"{out}/yellow_trips.parquet"}, zones=f"{sf001}/taxi_zones.parquet",
                    stage=f"{out}/stage", results=f"{out}/results", log=f"{out}/log",
                    table=f"lake_test_stage_{os.path.basename(out).replace('-', '_')}")


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _files(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            path = os.path.join(folder, name)
            found[path] = os.stat(path).st_mtime_ns
    return found


def test_rerun_is_idempotent_and_leaves_other_months(spark, lake):
    backfill(spark, lake, "r1", "2024-04-02T06:00:00Z")
    before = _sorted(read_stage(spark, lake.stage).collect())
    other = f"{lake.stage}/trip_type=yellow-trip-data/year=2024/month=02"
    other_files = _files(other)
    run = run_month(spark, lake, "yellow-trip-data", "2024", "01", "r2", "2024-04-02T07:00:00Z")
    assert run.written == [("yellow-trip-data", "2024", "01")]
    assert _sorted(read_stage(spark, lake.stage).collect()) == before
    assert _files(other) == other_files
    listed = spark.sql(f"SHOW PARTITIONS {lake.table}").count()
    assert listed == 4


def test_all_files_of_a_month_count(spark, lake):
    run_month(spark, lake, "yellow-trip-data", "2024", "01", "r1", "2024-04-02T06:00:00Z")
    stage = read_stage(spark, lake.stage)
    trips = stage.agg(F.sum("total_trips")).first()[0]
    raw = spark.read.parquet(lake.feeds[YELLOW])
    from taxilake.sources.feeds import conform
    from taxilake.operators.trips import filter_located, filter_period
    kept = filter_located(filter_period(conform(raw, YELLOW))).where(
        "year = '2024' AND month = '01' AND VendorID IS NOT NULL").count()
    assert trips == kept


def test_emptied_month_leaves_empty_partition(spark, lake, tmp_path):
    run_month(spark, lake, "yellow-trip-data", "2024", "01", "r1", "2024-04-02T06:00:00Z")
    empty_feed = str(tmp_path / "yellow_empty.parquet")
    spark.read.parquet(lake.feeds[YELLOW]).where("false").write.parquet(empty_feed)
    emptied = TripLake({YELLOW: empty_feed}, lake.zones, lake.stage, lake.results, lake.log, None)
    run = run_month(spark, emptied, "yellow-trip-data", "2024", "01", "r2", "2024-04-02T07:00:00Z")
    assert run.written == []
    assert read_stage(spark, lake.stage).count() == 0
    assert [s[3] for s in run.status] == ["Error"]


def test_validation_outputs(spark, lake):
    run_month(spark, lake, "yellow-trip-data", "2024", "01", "r1", "2024-04-02T06:00:00Z")
    run_month(spark, lake, "yellow-trip-data", "2024", "01", "r1", "2024-04-02T06:00:00Z")
    month_dir = f"{lake.results}/trip_type=yellow-trip-data/year=2024/month=01"
    csvs = [n for n in os.listdir(month_dir) if n.endswith(".csv")]
    assert len(csvs) == 1
    with open(os.path.join(month_dir, csvs[0])) as handle:
        assert handle.readline().startswith("check,check_level,check_status,constraint")
    log = read_validation_log(spark, lake.log)
    assert log.count() == 14
    assert log.select("ValidationID").distinct().count() == 7


def test_feeds_without_vendor_count_every_trip(spark, sf001):
    from taxilake.operators.summary import borough_pair_summary
    from taxilake.operators.trips import enrich
    from taxilake.sources.feeds import feed_paths, read_all_conformed
    from taxilake.sources.zones import borough_lookup, read_zone_text, typed_zones
    fhv = [f for f in FEEDS if f.name == "fhv-trip-data"][0]
    trips = read_all_conformed(spark, feed_paths(sf001, [fhv]))
    enriched = enrich(trips, borough_lookup(typed_zones(read_zone_text(spark, f"{sf001}/taxi_zones.parquet"))))
    stage = borough_pair_summary(enriched)
    assert stage.agg(F.sum("total_trips")).first()[0] == enriched.count()
    assert stage.where("avg_fare_amount IS NOT NULL").count() == 0


def test_raw_file_layout_gives_the_same_stage(spark, sf001, tmp_path):
    from taxilake.plans.monthly import lake_for, lake_for_files
    root = str(tmp_path / "lake")
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    for (key,) in yellow.select("object_key").distinct().collect():
        yellow.where(F.col("object_key") == key).drop("object_key").coalesce(1) \
            .write.parquet(f"{root}/{key}")
    # A file of another month that is not Parquet: a month's load must never open it.
    os.makedirs(f"{root}/raw/yellow-trip-data/year=2031/month=01")
    with open(f"{root}/raw/yellow-trip-data/year=2031/month=01/broken.parquet", "w") as handle:
        handle.write("not parquet")
    files = lake_for_files(root, f"{sf001}/taxi_zones.parquet", str(tmp_path / "out-files"),
                           feeds=[YELLOW])
    tables = lake_for(sf001, str(tmp_path / "out-tables"), feeds=[YELLOW])
    for lake in (files, tables):
        run_month(spark, lake, "yellow-trip-data", "2024", "01", "r", "2024-04-02T06:00:00Z")
    assert _sorted(read_stage(spark, files.stage).collect()) == _sorted(
        read_stage(spark, tables.stage).collect())


def test_registering_a_name_bound_elsewhere_fails(spark, tmp_path):
    from taxilake.sources.stage import register_stage, write_stage
    from taxilake.schemas import STAGE_SCHEMA
    rows = spark.createDataFrame([("yellow-trip-data", "2024", "01", "Queens", None, 1)
                                  + (None,) * 9], STAGE_SCHEMA)
    write_stage(rows, str(tmp_path / "a"))
    register_stage(spark, "bound_stage", str(tmp_path / "a"))
    register_stage(spark, "bound_stage", str(tmp_path / "a"))
    with pytest.raises(ValueError):
        register_stage(spark, "bound_stage", str(tmp_path / "b"))
    assert spark.sql("SHOW PARTITIONS bound_stage").count() == 1


def test_command_line_month_run(spark, sf001, tmp_path):
    from taxilake.plans.cli import main
    out = str(tmp_path / "out")
    report = main(["month", "--tables", sf001, "--output", out, "--feed", "yellow-trip-data",
                   "--year", "2024", "--month", "02", "--run-id", "cli", "--run-time",
                   "2024-04-02T06:00:00Z"])
    assert report["written"] == [("yellow-trip-data", "2024", "02")]
    assert read_stage(spark, f"{out}/stage").count() > 0


def test_months_with_different_column_types_load_together(spark, sf001, tmp_path):
    from taxilake.plans.monthly import lake_for, lake_for_files
    root = str(tmp_path / "lake")
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    keys = sorted(r[0] for r in yellow.select("object_key").distinct().collect())
    for i, key in enumerate(keys):
        part = yellow.where(F.col("object_key") == key).drop("object_key")
        if i % 2:
            # Another year's writer: bigint ids and a double passenger count.
            part = (part.withColumn("VendorID", F.col("VendorID").cast("long"))
                    .withColumn("passenger_count", F.col("passenger_count").cast("double")))
        part.coalesce(1).write.parquet(f"{root}/{key}")
    files = lake_for_files(root, f"{sf001}/taxi_zones.parquet", str(tmp_path / "out-files"),
                           feeds=[YELLOW])
    tables = lake_for(sf001, str(tmp_path / "out-tables"), feeds=[YELLOW])
    backfill(spark, files, "r", "2024-04-02T06:00:00Z")
    backfill(spark, tables, "r", "2024-04-02T06:00:00Z")
    assert _sorted(read_stage(spark, files.stage).collect()) == _sorted(
        read_stage(spark, tables.stage).collect())


def test_run_reports_step_counts(spark, lake):
    from taxilake.operators.diagnostics import step_row_counts
    from taxilake.plans.monthly import raw_trips, zone_lookup
    run = run_month(spark, lake, "yellow-trip-data", "2024", "01", "r", "2024-04-02T06:00:00Z")
    months = [("yellow-trip-data", "2024", "01")]
    want = step_row_counts(raw_trips(spark, lake, months), zone_lookup(spark, lake), 265).first()
    c = run.counts
    assert (c["raw_rows"], c["period_rows"], c["kept_rows"], c["enriched_rows"], c["vendor_rows"],
            c["stage_rows"]) == (want.raw_rows, want.period_rows, want.kept_rows, want.joined_rows,
                                 want.vendor_rows, want.stage_rows)


def test_stage_registers_twice_under_another_spelling(spark, sf001):
    root = tempfile.mkdtemp(prefix="taxilake-register-")
    lake = lake_for(sf001, f"file://{root}", "stage_by_uri")
    for run in ("one", "two"):
        run_month(spark, lake, "green-trip-data", "2024", "01", run, "2024-02-01T00:00:00Z")
    assert spark.table("stage_by_uri").count()
    spark.sql("DROP TABLE stage_by_uri")


def test_merged_report_reads_only_the_history_again(spark, sf001):
    from taxilake.plans.jobs import revenue_per_trip_by_route_merged
    read = revenue_per_trip_by_route_merged(spark, sf001).inputFiles()
    assert read and all("trip_summaries" in path for path in read)
