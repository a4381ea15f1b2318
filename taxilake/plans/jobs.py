"""One entry point per job, each taking a session and the folder of input tables.

The folder holds one Parquet table per name: the raw feeds ``yellow_trips``,
``green_trips``, ``fhv_trips`` and ``fhvhv_trips`` (each row with the
``object_key`` of its raw file), the zone lookup ``taxi_zones``, the arrival
notices ``trip_arrivals`` and the stage history ``trip_summaries``. Jobs that
write (stage, validation files, log, catalog, streaming checkpoints) do so in
a fresh folder under ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilake.functions.keys import decode_object_key
from taxilake.operators import demand, diagnostics, monitoring, profiling, quality, reports, revenue
from taxilake.operators.circulation import gathering_zones
from taxilake.operators.dependencies import column_dependencies as dependencies
from taxilake.operators.distinct_ranges import distinct_by_range, month_summaries
from taxilake.operators.fares import expected_fares
from taxilake.operators.pooling import poolable_trips as trips_to_pool
from taxilake.operators.release import releasable_counts
from taxilake.operators.shift import monthly_shift
from taxilake.operators.summary import borough_pair_summary
from taxilake.operators.trips import (
    enrich,
    filter_located,
    filter_period,
    select_month,
    with_dropoff_borough,
    with_pickup_borough,
    with_trip_duration,
)
from taxilake.plans.file_totals import file_totals, update_stage
from taxilake.plans.monthly import (
    backfill,
    compare_with_history,
    fresh_stage,
    lake_for,
    merge_history,
    named_months,
    run_month,
    seed_stage,
    stage_after,
    trip_validation,
    validate_and_record,
)
from taxilake.schemas import (
    ARRIVALS_SCHEMA,
    FEEDS,
    FHV,
    FHVHV,
    GREEN,
    PARTITION_KEYS,
    STAGE_COLUMNS,
    TRIP_KEY,
    YELLOW,
)
from taxilake.session import apply_job_settings, new_run_folder
from taxilake.sources import arrivals as arrival_src
from taxilake.sources.feeds import feed_paths, read_all_conformed, read_conformed, read_feed
from taxilake.sources.stage import partition_row_counts, read_stage, register_stage
from taxilake.sources.trip_store import read_trip_store, write_trip_store, zone_weeks
from taxilake.sources.validation_io import (
    append_validation_log,
    read_validation_csv,
    read_validation_log,
    write_validation_csv,
)
from taxilake.sources.zones import borough_lookup, read_zone_text, typed_zones
from taxilake.streaming.dedup import start_dedup
from taxilake.streaming.ingest import start_ingest
from taxilake.streaming.silences import start_silence_watch
from taxilake.streaming.stage_stream import start_stage_stream

# The feed-month the single-month jobs load.
MONTH = ("yellow-trip-data", "2024", "01")
# The yellow feed's raw tables, one for each layout of its files.
YELLOW_TABLES = (YELLOW.table, "yellow_trips_alt")
# Run id and run time of the validation-log jobs.
RUN_ID, RUN_TIME = "run-0001", "2024-04-02T06:00:00Z"


def _t(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def _start(spark: SparkSession) -> SparkSession:
    return apply_job_settings(spark)


def _conformed(spark: SparkSession, tables: str, keep_key: bool = False) -> DataFrame:
    return read_all_conformed(spark, feed_paths(tables), keep_key)


def _lookup(spark: SparkSession, tables: str) -> DataFrame:
    return borough_lookup(typed_zones(read_zone_text(spark, _t(tables, "taxi_zones"))))


def _located(spark: SparkSession, tables: str) -> DataFrame:
    return filter_located(filter_period(_conformed(spark, tables)))


def _enriched(spark: SparkSession, tables: str) -> DataFrame:
    return enrich(_conformed(spark, tables), _lookup(spark, tables))


def _history(spark: SparkSession, tables: str) -> DataFrame:
    return read_stage_history(spark, tables)


def read_stage_history(spark: SparkSession, tables: str) -> DataFrame:
    """The ``trip_summaries`` stage history in stage column order."""
    return spark.read.parquet(_t(tables, "trip_summaries")).select(*STAGE_COLUMNS)


def _one_month(spark: SparkSession, tables: str) -> DataFrame:
    trips = read_conformed(spark, _t(tables, YELLOW.table), YELLOW)
    return select_month(trips, *MONTH)


# --- sources and conformance -------------------------------------------------

def conform_yellow_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Yellow feed read against its declared schema and conformed."""
    _start(spark)
    return read_conformed(spark, _t(tables, YELLOW.table), YELLOW)


def conform_green_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Green feed read against its declared schema and conformed."""
    _start(spark)
    return read_conformed(spark, _t(tables, GREEN.table), GREEN)


def conform_fhv_trips(spark: SparkSession, tables: str) -> DataFrame:
    """For-hire feed read against its declared schema and conformed (vendor 0, no amounts)."""
    _start(spark)
    return read_conformed(spark, _t(tables, FHV.table), FHV)


def conform_fhvhv_trips(spark: SparkSession, tables: str) -> DataFrame:
    """High-volume for-hire feed read against its declared schema and conformed."""
    _start(spark)
    return read_conformed(spark, _t(tables, FHVHV.table), FHVHV)


def all_feeds_conformed(spark: SparkSession, tables: str) -> DataFrame:
    """The four feeds in one trip schema with feed and file month."""
    _start(spark)
    return _conformed(spark, tables)


def zone_lookup_typed(spark: SparkSession, tables: str) -> DataFrame:
    """The text zone lookup with an integer zone id."""
    _start(spark)
    return typed_zones(read_zone_text(spark, _t(tables, "taxi_zones")))


def raw_file_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Feed, year, month, file name and row count of every raw file."""
    _start(spark)
    keys = None
    for feed in FEEDS:
        part = read_feed(spark, _t(tables, feed.table), feed).select("object_key")
        keys = part if keys is None else keys.unionByName(part)
    return diagnostics.raw_file_partitions(keys)


def stage_table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The stage history as a stage table: written partitioned, then read back whole."""
    _start(spark)
    lake = lake_for(tables, new_run_folder(spark, "stage-scan"))
    seed_stage(_history(spark, tables), lake)
    return read_stage(spark, lake.stage)


def trip_store_by_zone_and_time(spark: SparkSession, tables: str) -> DataFrame:
    """All raw trips rewritten in zone and time order; returns the store's trips per zone and week."""
    _start(spark)
    store = f"{new_run_folder(spark, 'trip-store')}/store"
    write_trip_store(_conformed(spark, tables), store)
    return zone_weeks(read_trip_store(spark, store))


# --- trip steps ----------------------------------------------------------------

def trips_in_period(spark: SparkSession, tables: str) -> DataFrame:
    """Yellow trips of file month 2024-01 that pass the period rule."""
    _start(spark)
    return filter_period(_one_month(spark, tables))


def trips_located(spark: SparkSession, tables: str) -> DataFrame:
    """Yellow trips, every month, with both zone ids."""
    _start(spark)
    return filter_located(read_conformed(spark, _t(tables, YELLOW.table), YELLOW))


def trip_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Kept yellow trips of 2024-01 with their duration in minutes."""
    _start(spark)
    return with_trip_duration(filter_located(filter_period(_one_month(spark, tables))))


def pickup_borough_join(spark: SparkSession, tables: str) -> DataFrame:
    """Kept yellow trips of 2024-01 with duration and pickup borough."""
    _start(spark)
    kept = with_trip_duration(filter_located(filter_period(_one_month(spark, tables))))
    return with_pickup_borough(kept, _lookup(spark, tables))


def dropoff_borough_join(spark: SparkSession, tables: str) -> DataFrame:
    """Kept yellow trips of 2024-01 with duration, pickup and dropoff borough."""
    _start(spark)
    lookup = _lookup(spark, tables)
    kept = with_trip_duration(filter_located(filter_period(_one_month(spark, tables))))
    return with_dropoff_borough(with_pickup_borough(kept, lookup), lookup)


def enriched_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Kept trips of every feed-month with duration and boroughs."""
    _start(spark)
    return _enriched(spark, tables)


def borough_pair_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stage rows of every feed-month, computed without writing."""
    _start(spark)
    return borough_pair_summary(_enriched(spark, tables))


# --- the monthly load and its batch forms --------------------------------------

def monthly_trip_etl(spark: SparkSession, tables: str) -> DataFrame:
    """The monthly load of yellow 2024-01; returns the stage table after the run."""
    _start(spark)
    lake = lake_for(tables, new_run_folder(spark, "monthly"), _table_name("monthly"), [YELLOW])
    run_month(spark, lake, *MONTH, run_id=RUN_ID, run_time=RUN_TIME)
    return stage_after(spark, lake)


def stage_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed-month named by the raw files, loaded; returns the stage table."""
    _start(spark)
    lake = lake_for(tables, new_run_folder(spark, "backfill"), _table_name("backfill"))
    backfill(spark, lake, RUN_ID, RUN_TIME)
    return stage_after(spark, lake)


def stage_history_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Stage history plus every raw feed-month rebuilt, whole partitions replaced."""
    _start(spark)
    lake = lake_for(tables, new_run_folder(spark, "merge"), _table_name("merge"))
    seed_stage(_history(spark, tables), lake)
    backfill(spark, lake, RUN_ID, RUN_TIME)
    return stage_after(spark, lake)


def register_stage_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """The merged stage table registered in the catalog; its partitions with row counts."""
    _start(spark)
    table = _table_name("registered")
    lake = lake_for(tables, new_run_folder(spark, "register"), table)
    seed_stage(_history(spark, tables), lake)
    register_stage(spark, table, lake.stage)
    backfill(spark, lake, RUN_ID, RUN_TIME)
    return partition_row_counts(spark, table)


def _fresh_stage(spark: SparkSession, tables: str) -> DataFrame:
    return borough_pair_summary(_enriched(spark, tables))


def _merged_stage(spark: SparkSession, tables: str) -> DataFrame:
    rows, rebuilt = fresh_stage(spark, _conformed(spark, tables), _lookup(spark, tables))
    return merge_history(_history(spark, tables), rows, rebuilt)


def yellow_mixed_layout_load(spark: SparkSession, tables: str) -> DataFrame:
    """The yellow stage rebuilt from files of both layouts, which may share a month."""
    _start(spark)
    lake = lake_for(tables, new_run_folder(spark, "mixed-layouts"), feeds=[YELLOW])
    backfill(spark, replace(lake, feeds={YELLOW: tuple(_t(tables, name) for name in YELLOW_TABLES)}), RUN_ID, RUN_TIME)
    return stage_after(spark, lake)


def stage_totals_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Totals of every raw file per borough pair, from which the stage is written."""
    _start(spark)
    run = new_run_folder(spark, "file-totals")
    update_stage(spark, lake_for(tables, run), f"{run}/per-file")
    return file_totals(spark, f"{run}/per-file")


# --- reports -------------------------------------------------------------------

def avg_distance_by_pickup_borough(spark: SparkSession, tables: str) -> DataFrame:
    """Mean distance per pickup borough over the stage history."""
    _start(spark)
    return reports.avg_distance_by_pickup_borough(_history(spark, tables))


def avg_duration_by_dropoff_borough(spark: SparkSession, tables: str) -> DataFrame:
    """Mean duration per dropoff borough over the stage history."""
    _start(spark)
    return reports.avg_duration_by_dropoff_borough(_history(spark, tables))


def trips_by_borough_and_month(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per pickup borough and month over the stage history."""
    _start(spark)
    return reports.trips_by_borough_and_month(_history(spark, tables))


def revenue_per_trip_by_route(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per trip by feed and borough pair over the stage history."""
    _start(spark)
    return reports.revenue_per_trip_by_route(_history(spark, tables))


def trips_by_borough_and_month_merged(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly trips per pickup borough over history merged with the raw months."""
    _start(spark)
    return reports.trips_by_borough_and_month(_merged_stage(spark, tables))


def revenue_per_trip_by_route_merged(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per trip by route over history merged with the raw months."""
    _start(spark)
    return reports.revenue_per_trip_by_route(_merged_stage(spark, tables))


def avg_distance_by_pickup_borough_raw_months(spark: SparkSession, tables: str) -> DataFrame:
    """Mean distance per pickup borough over the freshly built raw months only."""
    _start(spark)
    return reports.avg_distance_by_pickup_borough(_fresh_stage(spark, tables))


def avg_duration_by_dropoff_borough_raw_months(spark: SparkSession, tables: str) -> DataFrame:
    """Mean duration per dropoff borough over the freshly built raw months only."""
    _start(spark)
    return reports.avg_duration_by_dropoff_borough(_fresh_stage(spark, tables))


def stage_month_compare(spark: SparkSession, tables: str) -> DataFrame:
    """Freshly built stage rows against the stored history rows a merge would replace."""
    _start(spark)
    return compare_with_history(_history(spark, tables), *fresh_stage(spark, _conformed(spark, tables), _lookup(spark, tables)))


def trips_month_over_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly trips per feed over history merged with the raw months, with the change."""
    _start(spark)
    return reports.trips_month_over_month(_merged_stage(spark, tables))


def trip_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    """Trips, distance and duration of the merged stage, with all subtotals."""
    _start(spark)
    return reports.trip_subtotals(_merged_stage(spark, tables))


def releasable_trip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly trip counts with at least ten trips behind every number."""
    _start(spark)
    return releasable_counts(_located(spark, tables), _lookup(spark, tables))


def distinct_trips_by_month_range(spark: SparkSession, tables: str) -> DataFrame:
    """Different trips and routes over every range of months, from stored monthly summaries."""
    _start(spark)
    path = f"{new_run_folder(spark, 'month-summaries')}/summaries"
    month_summaries(_conformed(spark, tables)).write.partitionBy("trip_type").parquet(path)
    return distinct_by_range(spark.read.parquet(path))


# --- demand and revenue --------------------------------------------------------

def busiest_zone_routes(spark: SparkSession, tables: str) -> DataFrame:
    """The ten busiest zone-to-zone routes of each feed and pickup borough."""
    _start(spark)
    return demand.busiest_routes(_enriched(spark, tables), typed_zones(read_zone_text(spark, _t(tables, "taxi_zones"))))


def hourly_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per feed, pickup borough and hour, next to the same hour a week earlier."""
    _start(spark)
    return demand.hourly_demand(_enriched(spark, tables))


def peak_trips_under_way(spark: SparkSession, tables: str) -> DataFrame:
    """The most trips under way at once per feed, pickup borough and day."""
    _start(spark)
    return demand.peak_under_way(_enriched(spark, tables))


def typical_route_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Trimmed mean distance and duration per feed and borough pair."""
    _start(spark)
    return demand.typical_measures(_enriched(spark, tables))


def zones_where_cabs_gather(spark: SparkSession, tables: str) -> DataFrame:
    """Zones where cabs pile up if each waits for its next trip where the last one ended."""
    _start(spark)
    return gathering_zones(_enriched(spark, tables), typed_zones(read_zone_text(spark, _t(tables, "taxi_zones"))))


def poolable_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Trips that could be saved if two parties on one route shared a cab."""
    _start(spark)
    # Counting the rows as filed reads no column.
    return trips_to_pool(_located(spark, tables), _lookup(spark, tables), _conformed(spark, tables).count())


def fare_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Taxi trips of the newest month with the fare that earlier months let expect."""
    _start(spark)
    taxis = read_conformed(spark, _t(tables, YELLOW.table), YELLOW).unionByName(read_conformed(spark, _t(tables, GREEN.table), GREEN))
    return expected_fares(enrich(taxis, _lookup(spark, tables)))


def high_volume_revenue_by_route(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue, driver pay and wait per trip of the high-volume feed."""
    _start(spark)
    return revenue.high_volume_revenue(read_feed(spark, _t(tables, FHVHV.table), FHVHV), _lookup(spark, tables))


def _matched_refunds(spark: SparkSession, tables: str) -> DataFrame:
    columns = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"]
    files = [spark.read.parquet(_t(tables, name)).select(*columns) for name in YELLOW_TABLES]
    return revenue.match_refunds(files[0].unionByName(files[1]))


def refunds_netted(spark: SparkSession, tables: str) -> DataFrame:
    """Yellow trips and revenue net of refunds; refunds without a charge are written as a table."""
    _start(spark)
    matched = _matched_refunds(spark, tables)
    revenue.open_refunds(matched).write.parquet(f"{new_run_folder(spark, 'refunds')}/open-refunds")
    return revenue.net_of_refunds(matched)


def open_refunds_traced(spark: SparkSession, tables: str) -> DataFrame:
    """Refunds that cancel no charge, with the latest earlier charge they may belong to."""
    _start(spark)
    return revenue.trace_refunds(_matched_refunds(spark, tables))


# --- monitoring ----------------------------------------------------------------

def checks_from_previous_month(spark: SparkSession, tables: str) -> DataFrame:
    """What held for each feed's previous month, tested on the month after it."""
    _start(spark)
    return monitoring.checks_from_previous_month(_conformed(spark, tables))


def monthly_value_shift(spark: SparkSession, tables: str) -> DataFrame:
    """How far each feed's distances, durations and amounts moved since the month before."""
    _start(spark)
    return monthly_shift(_enriched(spark, tables))


def lake_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Announced files, raw files and stage history side by side, month by month."""
    _start(spark)
    notices = arrival_src.read_arrivals(spark, _t(tables, "trip_arrivals")).select(
        decode_object_key(F.col("object_key")).alias("object_key"))
    names = [*YELLOW_TABLES, GREEN.table, FHV.table, FHVHV.table]
    arrived = reduce(DataFrame.unionByName, [spark.read.parquet(_t(tables, n)).select("object_key") for n in names])
    return monitoring.reconcile_lake(notices, arrived, _history(spark, tables))


# --- quality -------------------------------------------------------------------

def _per_month(df: DataFrame, constraint: quality.Constraint) -> DataFrame:
    return quality.constraint_rows(df, [constraint], by=PARTITION_KEYS).select(
        *PARTITION_KEYS, "metric", "constraint_status")


def _per_month_columns(df: DataFrame, constraints: list[quality.Constraint]) -> DataFrame:
    return quality.constraint_rows(df, constraints, by=PARTITION_KEYS).select(
        *PARTITION_KEYS, "column_name", "metric", "constraint_status")


def check_size(spark: SparkSession, tables: str) -> DataFrame:
    """Row-count constraint (at least 3 rows) per feed-month of the raw trips."""
    _start(spark)
    return _per_month(_conformed(spark, tables), quality.size(lambda m: m >= 3, "at least 3"))


def check_min(spark: SparkSession, tables: str) -> DataFrame:
    """Least passenger count per feed-month, required to be 0."""
    _start(spark)
    return _per_month(_conformed(spark, tables),
                      quality.has_min("passenger_count", lambda m: m == 0, "equal to 0"))


def check_complete(spark: SparkSession, tables: str) -> DataFrame:
    """Completeness of the trip key and vendor columns per feed-month."""
    _start(spark)
    cols = ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "VendorID"]
    return _per_month_columns(_conformed(spark, tables), [quality.completeness(c) for c in cols])


def check_uniqueness(spark: SparkSession, tables: str) -> DataFrame:
    """Uniqueness of the trip key per feed-month of the raw trips."""
    _start(spark)
    return _per_month(_conformed(spark, tables), quality.uniqueness(TRIP_KEY))


def check_contained_in(spark: SparkSession, tables: str) -> DataFrame:
    """Share of enriched trips whose boroughs are among the six allowed, per feed-month."""
    _start(spark)
    return _per_month_columns(_enriched(spark, tables), [
        quality.contained_in("PUBorough", quality.NYC_BOROUGHS),
        quality.contained_in("DOBorough", quality.NYC_BOROUGHS),
    ])


def check_non_negative(spark: SparkSession, tables: str) -> DataFrame:
    """Share of raw trips with non-negative distance and amounts, per feed-month."""
    _start(spark)
    cols = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
    return _per_month_columns(_conformed(spark, tables), [quality.non_negative(c) for c in cols])


def check_unique(spark: SparkSession, tables: str) -> DataFrame:
    """Uniqueness of the lookup's zone ids and the notices' message ids and sequencers."""
    _start(spark)
    zones = read_zone_text(spark, _t(tables, "taxi_zones"))
    notices = arrival_src.read_arrivals(spark, _t(tables, "trip_arrivals"))
    parts = [
        quality.constraint_rows(zones, [quality.unique("LocationID")])
        .select(F.lit("taxi_zones").alias("table_name"), "*"),
        quality.constraint_rows(notices, [quality.unique("message_id"), quality.unique("sequencer")])
        .select(F.lit("trip_arrivals").alias("table_name"), "*"),
    ]
    return parts[0].unionByName(parts[1]).select("table_name", "column_name", "metric",
                                                 "constraint_status")


def verify_zone_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Two named checks of the zone lookup, one row per constraint."""
    _start(spark)
    zones = read_zone_text(spark, _t(tables, "taxi_zones"))
    checks = [
        quality.Check("Lookup Keys", quality.ERROR, (
            quality.size(lambda m: m >= 3, "at least 3", "Size (rows >= 3)"),
            quality.completeness("LocationID"),
            quality.uniqueness(["LocationID"]),
        )),
        quality.Check("Lookup Boroughs", quality.WARNING, (
            quality.contained_in("Borough", quality.NYC_BOROUGHS),
            quality.completeness("service_zone"),
        )),
    ]
    return quality.verify(zones, checks)


def validate_trips(spark: SparkSession, tables: str) -> DataFrame:
    """The three trip checks on the enriched yellow trips of 2024-01."""
    _start(spark)
    enriched = enrich(_one_month(spark, tables), _lookup(spark, tables))
    groups = spark.createDataFrame([MONTH], ", ".join(f"{k} string" for k in PARTITION_KEYS))
    return quality.verify(enriched, quality.trip_checks(), by=PARTITION_KEYS, groups=groups)


def _validation_run(spark: SparkSession, tables: str, name: str) -> DataFrame:
    lake = lake_for(tables, new_run_folder(spark, name))
    months = named_months(spark, lake)
    results = trip_validation(spark, _enriched(spark, tables), months)
    return validate_and_record(spark, results, months, lake, RUN_ID, RUN_TIME)


def monthly_validation_results(spark: SparkSession, tables: str) -> DataFrame:
    """The three trip checks for every feed-month, written as CSV and read back typed."""
    _start(spark)
    return _validation_run(spark, tables, "validation")


def verification_status(spark: SparkSession, tables: str) -> DataFrame:
    """Worst check status per feed-month."""
    _start(spark)
    return quality.verification_status(_validation_run(spark, tables, "status"))


def validation_results_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Validation CSV files of every feed-month read back as text."""
    _start(spark)
    lake = lake_for(tables, new_run_folder(spark, "results-csv"))
    results = trip_validation(spark, _enriched(spark, tables), named_months(spark, lake))
    write_validation_csv(results, lake.results)
    return read_validation_csv(spark, lake.results)


def validation_log_append(spark: SparkSession, tables: str) -> DataFrame:
    """Log entries of one validation run, appended to a log table and read back."""
    _start(spark)
    lake = lake_for(tables, new_run_folder(spark, "log"))
    results = _validation_run(spark, tables, "log-results")
    append_validation_log(results, lake.log, RUN_ID, RUN_TIME)
    return read_validation_log(spark, lake.log)


# --- profiling -----------------------------------------------------------------

def _raw_tables(spark: SparkSession, tables: str, with_zones: bool) -> dict[str, DataFrame]:
    out = {}
    if with_zones:
        out["taxi_zones"] = spark.read.parquet(_t(tables, "taxi_zones"))
    for feed in FEEDS:
        out[feed.table] = spark.read.parquet(_t(tables, feed.table))
    return out


def profile_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Row and column counts of the lookup and the four feeds."""
    _start(spark)
    return profiling.profile_shape(_raw_tables(spark, tables, True))


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """First two yellow rows under the all-columns ascending order."""
    _start(spark)
    return profiling.preview(spark.read.parquet(_t(tables, YELLOW.table)), 2)


def distinct_boroughs(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct borough texts of the lookup."""
    _start(spark)
    return profiling.distinct_values(spark.read.parquet(_t(tables, "taxi_zones")), "Borough")


def trip_time_range(spark: SparkSession, tables: str) -> DataFrame:
    """Earliest and latest pickup and dropoff per feed."""
    _start(spark)
    return profiling.time_range(_conformed(spark, tables))


DESCRIBED_COLUMNS = (
    "VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "tpep_pickup_datetime", "tpep_dropoff_datetime",
)


def describe_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Summary statistics with exact quartiles of the yellow numeric and time columns."""
    _start(spark)
    yellow = spark.read.parquet(_t(tables, YELLOW.table))
    return profiling.describe_columns(yellow, DESCRIBED_COLUMNS)


def describe_columns_approx(spark: SparkSession, tables: str) -> DataFrame:
    """The same summary with sketch quartiles, in one pass."""
    _start(spark)
    yellow = spark.read.parquet(_t(tables, YELLOW.table))
    return profiling.describe_columns_approx(yellow, DESCRIBED_COLUMNS)


def approx_distinct_per_column(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct values of every feed column."""
    _start(spark)
    return profiling.approx_distinct_per_column(_raw_tables(spark, tables, False))


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Null counts of every column of the lookup and the feeds."""
    _start(spark)
    return profiling.null_profile(_raw_tables(spark, tables, True))


def duration_quantiles_by_borough(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch median and 90th percentile duration per feed and pickup borough."""
    _start(spark)
    return profiling.duration_quantiles(_enriched(spark, tables))


def column_dependencies(spark: SparkSession, tables: str) -> DataFrame:
    """Columns of the high-volume feed that one or two other columns determine."""
    _start(spark)
    return dependencies(spark.read.parquet(_t(tables, FHVHV.table)))


# --- diagnostics ---------------------------------------------------------------

def late_rows_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per file month and pickup month, per feed."""
    _start(spark)
    return diagnostics.late_rows_matrix(_conformed(spark, tables))


def misfiled_trip_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Per raw file: rows kept and dropped by the period and zone rules."""
    _start(spark)
    return diagnostics.misfiled_trip_rows(_conformed(spark, tables, keep_key=True))


def duplicate_trip_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Trip keys seen more than once within a feed-month."""
    _start(spark)
    return diagnostics.duplicate_trip_keys(_conformed(spark, tables))


def unmatched_location_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per feed, side and zone id unknown to the lookup."""
    _start(spark)
    return diagnostics.unmatched_location_ids(_conformed(spark, tables), _lookup(spark, tables))


def zone_coverage_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed-month, the share of kept trips whose zones resolve to a borough."""
    _start(spark)
    return diagnostics.zone_coverage(_enriched(spark, tables))


def run_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts after each step of the monthly load, per feed-month."""
    _start(spark)
    zones = spark.read.parquet(_t(tables, "taxi_zones"))
    zone_rows = zones.count()
    return diagnostics.step_row_counts(_conformed(spark, tables), _lookup(spark, tables), zone_rows)


# --- arrivals ------------------------------------------------------------------

def arrival_key_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Each arrival notice parsed into feed, file month and file name."""
    _start(spark)
    parsed = arrival_src.parse_arrival_keys(arrival_src.read_arrivals(spark, _t(tables, "trip_arrivals")))
    return parsed.select("message_id", "event_time", "object_key_decoded", "trip_type", "year",
                         "month", "file_name", "valid")


def arrival_worklist(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct feed-months announced by usable notices, with file and notice counts."""
    _start(spark)
    parsed = arrival_src.parse_arrival_keys(arrival_src.read_arrivals(spark, _t(tables, "trip_arrivals")))
    return arrival_src.arrival_worklist(parsed)


def _table_name(prefix: str) -> str:
    return f"trip_stage_{prefix}_{uuid.uuid4().hex[:8]}"


# --- streaming -----------------------------------------------------------------

def _stream_of(spark: SparkSession, tables: str, name: str, schema: StructType) -> DataFrame:
    # The pattern matches a single file as well as a folder of part files.
    return spark.readStream.schema(schema).parquet(f"{tables}/{name}.parquet*")


def arrival_triggered_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Notices read as a stream drive monthly loads; returns the stage table afterwards."""
    _start(spark)
    run = new_run_folder(spark, "ingest")
    lake = lake_for(tables, run, _table_name("ingest"))
    notices = _stream_of(spark, tables, "trip_arrivals", ARRIVALS_SCHEMA)
    query = start_ingest(spark, notices, lake, f"{run}/checkpoint", f"{run}/skipped",
                         RUN_ID, RUN_TIME)
    query.awaitTermination()
    return stage_after(spark, lake)


def arrivals_dedup_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Notices read as a stream, collapsed to one row per upload."""
    _start(spark)
    run = new_run_folder(spark, "dedup")
    notices = _stream_of(spark, tables, "trip_arrivals", ARRIVALS_SCHEMA)
    start_dedup(notices, f"{run}/uploads", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/uploads")


def feed_silences(spark: SparkSession, tables: str) -> DataFrame:
    """Bursts of each feed's uploads and the silences after them, from notices read as a stream."""
    _start(spark)
    run = new_run_folder(spark, "silences")
    notices = _stream_of(spark, tables, "trip_arrivals", ARRIVALS_SCHEMA)
    start_silence_watch(notices, f"{run}/bursts", f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/bursts")


def stage_stream_aggregate(spark: SparkSession, tables: str) -> DataFrame:
    """Yellow stage rows maintained from the yellow feed read as a stream."""
    _start(spark)
    run = new_run_folder(spark, "stage-stream")
    rows = _stream_of(spark, tables, YELLOW.table, YELLOW.schema)
    query = start_stage_stream(spark, rows, YELLOW, _lookup(spark, tables), f"{run}/stage",
                               f"{run}/checkpoint")
    query.awaitTermination()
    return read_stage(spark, f"{run}/stage")
