"""Raw-feed diagnostics: file partitions, misfiled rows, duplicates, unknown zones, step counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.functions.keys import key_file_name, key_month, key_segment, key_year
from taxilake.operators.joins import broadcast_if_small
from taxilake.operators.trips import located_rule, period_rule
from taxilake.schemas import PARTITION_KEYS, TRIP_KEY



def raw_file_partitions(object_keys: DataFrame) -> DataFrame:
    """Feed, year, month and file name of every raw file, with its row count.

    ``object_keys`` has one ``object_key`` row per raw trip row. Rows are
    counted per key first (partial aggregation), and only the distinct keys
    are parsed. A key without ``year=YYYY/month=MM`` fails the job, naming the key.
    """
    per_key = object_keys.groupBy("object_key").agg(F.count(F.lit(1)).alias("rows"))
    key = F.col("object_key")
    year = key_year(key)
    checked = F.when(year.isNotNull(), year).otherwise(
        F.raise_error(F.concat(F.lit("raw file key names no year=YYYY/month=MM: "), key))
    )
    return per_key.select(
        "object_key",
        key_segment(key, 2).alias("trip_type"),
        checked.alias("year"),
        key_month(key).alias("month"),
        key_file_name(key).alias("file_name"),
        "rows",
    )


def late_rows_matrix(conformed: DataFrame) -> DataFrame:
    """Rows per file month and actual pickup month (``YYYY-MM``; null for a null pickup)."""
    return conformed.groupBy(
        *PARTITION_KEYS, F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("rows"))


def misfiled_trip_rows(raw_keyed: DataFrame) -> DataFrame:
    """Per raw file: rows, and how many the period rule and the zone rule drop or keep.

    ``raw_keyed`` is conformed trips with their ``object_key``. Each row falls
    in exactly one of ``null_time``, ``off_period``, ``no_zone`` and ``kept``.
    """
    has_times = F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
    in_period = period_rule()
    return raw_keyed.groupBy("object_key", *PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has_times).alias("null_time"),
        F.count_if(has_times & ~F.coalesce(in_period, F.lit(False))).alias("off_period"),
        F.count_if(has_times & F.coalesce(in_period, F.lit(False)) & ~located_rule()).alias("no_zone"),
        F.count_if(has_times & F.coalesce(in_period, F.lit(False)) & located_rule()).alias("kept"),
    )


def duplicate_trip_keys(conformed: DataFrame) -> DataFrame:
    """Trip keys seen more than once within a feed-month, with their number of copies.

    Nulls compare equal; rows whose four key values are all null are ignored.
    """
    all_null = F.col(TRIP_KEY[0]).isNull()
    for c in TRIP_KEY[1:]:
        all_null = all_null & F.col(c).isNull()
    return (
        conformed.where(~all_null)
        .groupBy(*PARTITION_KEYS, *TRIP_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unmatched_location_ids(conformed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips per feed, side and zone id whose id has no row in the lookup.

    Ids are counted first (partial aggregation), then the few distinct ids
    are anti-joined to the lookup.
    """
    sides = conformed.select("trip_type", F.inline(F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("side"), F.col("DOLocationID").alias("location_id")),
    )))
    counted = (sides.where(F.col("location_id").isNotNull())
               .groupBy("trip_type", "side", "location_id").agg(F.count(F.lit(1)).alias("trips")))
    known = broadcast_if_small(lookup.select(F.col("LocationID").alias("location_id")))
    return counted.join(known, "location_id", "left_anti").select(
        "trip_type", "side", "location_id", "trips")


def step_row_counts(raw_keyed: DataFrame, lookup: DataFrame, zone_rows: int) -> DataFrame:
    """Row counts after each step of the monthly load, per feed-month, in one pass.

    ``raw_rows`` rows whose key names the month; ``period_rows`` passing the
    period rule; ``kept_rows`` also located; ``joined_rows`` after the borough
    joins; ``vendor_rows`` kept rows with a vendor; ``stage_rows`` distinct
    borough pairs among kept rows; ``zone_rows`` rows of the lookup.
    """
    in_period = F.coalesce(period_rule(), F.lit(False))
    kept = in_period & located_rule()
    small = broadcast_if_small(lookup)
    pu = small.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("PUBorough"))
    do = small.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("DOBorough"))
    flagged = (
        raw_keyed.where(F.col("year").isNotNull())
        .select(*PARTITION_KEYS, "PULocationID", "DOLocationID", "VendorID",
                in_period.alias("_period"), kept.alias("_kept"))
        .join(pu, F.col("PULocationID") == F.col("_pu"), "left")
        .join(do, F.col("DOLocationID") == F.col("_do"), "left")
    )
    by_pair = flagged.groupBy(
        *PARTITION_KEYS, "_kept",
        F.when(F.col("_kept"), F.col("PUBorough")).alias("PUBorough"),
        F.when(F.col("_kept"), F.col("DOBorough")).alias("DOBorough"),
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_period").alias("_period_rows"),
        F.count_if(F.col("_kept") & F.col("VendorID").isNotNull()).alias("_vendor_rows"),
    )
    return by_pair.groupBy(*PARTITION_KEYS).agg(
        F.sum("_rows").alias("raw_rows"),
        F.sum("_period_rows").alias("period_rows"),
        F.sum(F.when(F.col("_kept"), F.col("_rows")).otherwise(0)).alias("kept_rows"),
        F.sum(F.when(F.col("_kept"), F.col("_rows")).otherwise(0)).alias("joined_rows"),
        F.sum("_vendor_rows").alias("vendor_rows"),
        F.count_if("_kept").alias("stage_rows"),
        F.lit(zone_rows).cast("long").alias("zone_rows"),
    )



def zone_coverage(enriched: DataFrame) -> DataFrame:
    """Per feed-month: kept trips and the share whose pickup and dropoff zones have a borough.

    A low share means the zone lookup is behind the feed (new zone ids) or
    the feed carries invalid ids; both distort the borough reports.
    """
    rows = F.count(F.lit(1))
    return enriched.groupBy(*PARTITION_KEYS).agg(
        rows.alias("kept_rows"),
        F.count("PUBorough").alias("pickup_matched"),
        F.count("DOBorough").alias("dropoff_matched"),
        (F.count("PUBorough") / rows).alias("pickup_share"),
        (F.count("DOBorough") / rows).alias("dropoff_share"),
    )
