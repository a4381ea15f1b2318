"""Declared schemas: raw feeds, conformed trips, stage rows, validation rows.

Raw feed files keep the publisher's column names and case. Each feed is
described once here, including which of its columns are the pickup and
dropoff times, so the rest of the package works on one conformed schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


YELLOW_SCHEMA = _struct(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("Airport_fee", DoubleType()),
    ("object_key", StringType()),
)

GREEN_SCHEMA = _struct(
    ("VendorID", IntegerType()),
    ("lpep_pickup_datetime", TimestampNTZType()),
    ("lpep_dropoff_datetime", TimestampNTZType()),
    ("store_and_fwd_flag", StringType()),
    ("RatecodeID", LongType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("ehail_fee", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("payment_type", LongType()),
    ("trip_type", LongType()),
    ("congestion_surcharge", DoubleType()),
    ("object_key", StringType()),
)

FHV_SCHEMA = _struct(
    ("dispatching_base_num", StringType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropOff_datetime", TimestampNTZType()),
    ("PUlocationID", IntegerType()),
    ("DOlocationID", IntegerType()),
    ("SR_Flag", IntegerType()),
    ("Affiliated_base_number", StringType()),
    ("object_key", StringType()),
)

FHVHV_SCHEMA = _struct(
    ("hvfhs_license_num", StringType()),
    ("dispatching_base_num", StringType()),
    ("originating_base_num", StringType()),
    ("request_datetime", TimestampNTZType()),
    ("on_scene_datetime", TimestampNTZType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropoff_datetime", TimestampNTZType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("trip_miles", DoubleType()),
    ("trip_time", LongType()),
    ("base_passenger_fare", DoubleType()),
    ("tolls", DoubleType()),
    ("bcf", DoubleType()),
    ("sales_tax", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
    ("tips", DoubleType()),
    ("driver_pay", DoubleType()),
    ("shared_request_flag", StringType()),
    ("shared_match_flag", StringType()),
    ("access_a_ride_flag", StringType()),
    ("wav_request_flag", StringType()),
    ("wav_match_flag", StringType()),
    ("object_key", StringType()),
)


@dataclass(frozen=True)
class Feed:
    """One raw trip feed: its name in object keys, table name and time columns."""

    name: str
    table: str
    pickup: str
    dropoff: str
    schema: StructType
    has_vendor: bool


YELLOW = Feed("yellow-trip-data", "yellow_trips", "tpep_pickup_datetime",
              "tpep_dropoff_datetime", YELLOW_SCHEMA, True)
GREEN = Feed("green-trip-data", "green_trips", "lpep_pickup_datetime",
             "lpep_dropoff_datetime", GREEN_SCHEMA, True)
FHV = Feed("fhv-trip-data", "fhv_trips", "pickup_datetime", "dropoff_datetime", FHV_SCHEMA, False)
FHVHV = Feed("fhvhv-trip-data", "fhvhv_trips", "pickup_datetime", "dropoff_datetime",
             FHVHV_SCHEMA, False)
FEEDS: tuple[Feed, ...] = (YELLOW, GREEN, FHV, FHVHV)
FEEDS_BY_NAME: dict[str, Feed] = {feed.name: feed for feed in FEEDS}
FEED_NAMES: tuple[str, ...] = tuple(FEEDS_BY_NAME)


def feed_named(name: str) -> Feed:
    """The feed whose object-key name is exactly ``name`` (such as ``green-trip-data``)."""
    try:
        return FEEDS_BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown trip feed {name!r}; expected one of {FEED_NAMES}") from None

# Stage partition keys, in path order.
PARTITION_KEYS: tuple[str, ...] = ("trip_type", "year", "month")

# The common trip schema every feed is conformed to.
TRIP_MEASURES: tuple[tuple[str, object], ...] = (
    ("VendorID", IntegerType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("tip_amount", DoubleType()),
    ("total_amount", DoubleType()),
)

CONFORMED_SCHEMA = _struct(
    ("trip_type", StringType()),
    ("year", StringType()),
    ("month", StringType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropoff_datetime", TimestampNTZType()),
    *TRIP_MEASURES,
)

CONFORMED_COLUMNS: tuple[str, ...] = tuple(CONFORMED_SCHEMA.fieldNames())

ENRICHED_COLUMNS: tuple[str, ...] = CONFORMED_COLUMNS + ("trip_duration", "PUBorough", "DOBorough")

# The columns that identify a trip for the duplicates check.
TRIP_KEY: tuple[str, ...] = ("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID")

# Stage rows without their partition keys, in stored order.
STAGE_VALUE_SCHEMA = _struct(
    ("PUBorough", StringType()),
    ("DOBorough", StringType()),
    ("total_trips", LongType()),
    ("avg_trip_distance", DoubleType()),
    ("avg_trip_duration", DoubleType()),
    ("avg_passenger_count", DoubleType()),
    ("avg_total_amount", DoubleType()),
    ("avg_tip_amount", DoubleType()),
    ("avg_fare_amount", DoubleType()),
    ("avg_extra", DoubleType()),
    ("total_trip_distance", DoubleType()),
    ("total_trip_duration", DoubleType()),
)

STAGE_SCHEMA = StructType(
    [StructField(k, StringType(), True) for k in PARTITION_KEYS] + STAGE_VALUE_SCHEMA.fields
)

STAGE_COLUMNS: tuple[str, ...] = tuple(STAGE_SCHEMA.fieldNames())

ZONE_TEXT_SCHEMA = _struct(
    ("LocationID", StringType()),
    ("Borough", StringType()),
    ("Zone", StringType()),
    ("service_zone", StringType()),
)

ARRIVALS_SCHEMA = _struct(
    ("message_id", StringType()),
    ("event_time", TimestampType()),
    ("event_name", StringType()),
    ("bucket", StringType()),
    ("object_key", StringType()),
    ("object_size", LongType()),
    ("sequencer", StringType()),
)

RESULT_COLUMNS: tuple[str, ...] = (
    "check", "check_level", "check_status", "constraint", "constraint_status",
    "constraint_message", "metric",
)

LOG_SCHEMA = _struct(
    ("ValidationID", StringType()),
    ("Timestamp", StringType()),
    ("trip_type", StringType()),
    ("year", StringType()),
    ("month", StringType()),
    ("Check", StringType()),
    ("Constraint", StringType()),
    ("Status", StringType()),
    ("Message", StringType()),
)

