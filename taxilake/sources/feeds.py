"""Raw trip feeds: schema-checked reads and conformance to one trip schema.

A raw feed table holds the publisher's columns plus ``object_key``, the raw
file each row came from (``raw/<feed>/year=YYYY/month=MM/<file>.parquet``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from taxilake.functions.keys import key_month, key_year
from taxilake.schemas import CONFORMED_COLUMNS, FEEDS, TRIP_MEASURES, Feed

# File footers read at the same time.
FOOTERS_AT_ONCE = 16

_COMPATIBLE = {
    TimestampNTZType: (TimestampNTZType,),
    StringType: (StringType,),
}


def _compatible(found: DataType, declared: DataType) -> bool:
    if isinstance(declared, NumericType):
        return isinstance(found, NumericType)
    allowed = _COMPATIBLE.get(type(declared), (type(declared),))
    return isinstance(found, allowed)


def _lookup(schema: StructType) -> dict[str, str]:
    return {name.lower(): name for name in schema.fieldNames()}


def required_columns(feed: Feed, keyed: bool = True) -> tuple[str, ...]:
    """Declared columns the conformed trip needs, for schema checks.

    ``keyed`` tables carry ``object_key`` as a column; raw files do not.
    """
    names = [feed.pickup, feed.dropoff] + (["object_key"] if keyed else [])
    declared = _lookup(feed.schema)
    for name, _ in TRIP_MEASURES:
        if name.lower() in declared:
            names.append(declared[name.lower()])
    return tuple(dict.fromkeys(names))


def check_feed_schema(found: StructType, feed: Feed, source: str = "", keyed: bool = True) -> None:
    """Fail when a column the conformed trip needs is missing or has an unusable type.

    Names match case-insensitively, as feeds change the case of their ids
    (``PUlocationID``). Numeric widths may differ (int against bigint).
    """
    present = {f.name.lower(): f for f in found.fields}
    declared = {f.name.lower(): f for f in feed.schema.fields}
    required = required_columns(feed, keyed)
    missing = [n for n in required if n.lower() not in present]
    if missing:
        raise ValueError(f"{feed.name} input {source} lacks required columns {missing}")
    wrong = [
        f"{n}: {present[n.lower()].dataType.simpleString()} (declared "
        f"{declared[n.lower()].dataType.simpleString()})"
        for n in required
        if not _compatible(present[n.lower()].dataType, declared[n.lower()].dataType)
    ]
    if wrong:
        raise ValueError(f"{feed.name} input {source} has columns of unusable types: {wrong}")


def read_table(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """One raw feed table with the types of its own files, after checking its schema.

    Only a file footer is read for the check.
    """
    raw = spark.read.parquet(path)
    check_feed_schema(raw.schema, feed, path)
    return raw


def read_feed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """:func:`read_table` with every column cast to its declared type.

    So a feed whose writer widened int to bigint still reads.
    """
    raw = read_table(spark, path, feed)
    present = _lookup(raw.schema)
    cols = [
        F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name)
        for f in feed.schema.fields
        if f.name.lower() in present
    ]
    return raw.select(*cols)


def raw_files(spark: SparkSession, root: str, feed: Feed,
              months: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """The feed's raw Parquet files: ``path``, ``object_key``, ``length`` and ``modificationTime``.

    Files live under ``<root>/raw/<feed>/year=YYYY/month=MM/``; the key is the
    path from ``raw/`` on. Only a listing is read, of the folders of ``months``
    (year, month) where given, so the cost grows with the files, not the trips.
    """
    base = f"{root.rstrip('/')}/raw/{feed.name}"
    if months is not None:
        base += "/{" + ",".join(f"year={y}/month={m}" for y, m in sorted(set(months))) + "}"
    reader = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet"))
    try:
        found = reader.load(base)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, object_key string, length long, modificationTime timestamp")
    return found.select("path", _key_from_path(F.col("path"), feed).alias("object_key"), "length", "modificationTime")


def _key_from_path(path: Column, feed: Feed) -> Column:
    return F.concat(F.lit(f"raw/{feed.name}/"), F.substring_index(path, f"/raw/{feed.name}/", -1))


def file_layouts(spark: SparkSession, paths: Sequence[str], feed: Feed) -> list[tuple[StructType, list[str]]]:
    """Raw files grouped by the columns and types that a trip needs from them.

    Every file's footer is read, several at a time. A file without a required
    column, or with one of an unusable type, fails the call and is named.
    """
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    needed = {name.lower() for name in required_columns(feed, keyed=False)}
    layouts: dict[tuple, tuple[StructType, list[str]]] = {}
    for path, found in zip(paths, schemas):
        check_feed_schema(found, feed, path, keyed=False)
        used = StructType(sorted((f for f in found.fields if f.name.lower() in needed), key=lambda f: f.name.lower()))
        kinds = tuple((f.name.lower(), f.dataType.simpleString()) for f in used.fields)
        layouts.setdefault(kinds, (used, []))[1].append(path)
    return list(layouts.values())


def read_raw_files(spark: SparkSession, feed: Feed, paths: Sequence[str]) -> DataFrame | None:
    """Trips of raw files of any mix of layouts, conformed, with their ``object_key``; None without files.

    Writers of one feed differ in column types (an id as int or bigint, a count as
    bigint or double), in column order and in extra columns, also within a month.
    Each layout is scanned once, with its own types, whatever months its files cover.
    """
    frames = []
    for layout, own in file_layouts(spark, paths, feed):
        raw = spark.read.schema(layout).option("recursiveFileLookup", "true").parquet(*own)
        keyed = raw.select("*", _key_from_path(F.col("_metadata.file_path"), feed).alias("object_key"))
        frames.append(conform(keyed, feed, keep_key=True, fractions=True))
    return reduce(DataFrame.unionByName, frames) if frames else None


def conform(raw: DataFrame, feed: Feed, keep_key: bool = False, fractions: bool = False) -> DataFrame:
    """Conform one raw feed to the common trip schema.

    ``trip_type`` is the feed name; ``year`` and ``month`` are the file month
    digits of ``object_key``. Pickup and dropoff are the feed's own time
    columns, unchanged. Measures come from same-named columns (any case) and
    are typed nulls when the feed lacks them; feeds without a vendor column
    get vendor 0, so every trip counts as a trip with a vendor. A feed's own
    ``trip_type`` column (hail or dispatch) is not carried. With
    ``keep_key`` the raw ``object_key`` is kept as a last column. With
    ``fractions`` the passenger count stays a double, so that a layout that
    writes one loses nothing; else it is a whole number.
    """
    present = _lookup(raw.schema)

    def pick(name: str) -> Column:
        return F.col(present[name.lower()])

    measures: list[Column] = []
    for name, dtype in TRIP_MEASURES:
        dtype = DoubleType() if fractions and isinstance(dtype, LongType) else dtype
        if name == "VendorID" and not feed.has_vendor:
            measures.append(F.lit(0).cast(dtype).alias(name))
        elif name.lower() in present:
            measures.append(pick(name).cast(dtype).alias(name))
        else:
            measures.append(F.lit(None).cast(dtype).alias(name))
    key = pick("object_key")
    return raw.select(
        F.lit(feed.name).alias("trip_type"),
        key_year(key).alias("year"),
        key_month(key).alias("month"),
        pick(feed.pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        pick(feed.dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        *measures,
        *([key.alias("object_key")] if keep_key else []),
    )


def read_conformed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """:func:`read_feed` followed by :func:`conform`."""
    return conform(read_feed(spark, path, feed), feed)


def feed_paths(folder: str, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, str]:
    """Paths of the raw feed tables stored as ``<folder>/<table>.parquet``."""
    return {feed: f"{folder.rstrip('/')}/{feed.table}.parquet" for feed in feeds}


def read_all_conformed(spark: SparkSession, paths: dict[Feed, str],
                       keep_key: bool = False) -> DataFrame:
    """All feeds conformed and unioned by name into one trip DataFrame.

    Each feed is read and conformed on its own, because their files differ in
    column names and types; the union is a narrow operation (no shuffle).
    """
    frames = [conform(read_feed(spark, path, feed), feed, keep_key) for feed, path in paths.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select(*CONFORMED_COLUMNS, *(["object_key"] if keep_key else []))


# DuckDB statements of each feed conformed, over views named after the feed
# tables; test oracles for :func:`conform` and :func:`read_all_conformed`.
_YEAR_SQL = r"nullif(regexp_extract(object_key, 'year=(\d{4})/month=(\d{2})', 1), '') AS year"
_MONTH_SQL = r"nullif(regexp_extract(object_key, 'year=(\d{4})/month=(\d{2})', 2), '') AS month"
_NO_AMOUNTS_SQL = """CAST(NULL AS BIGINT) AS passenger_count, CAST(NULL AS DOUBLE) AS trip_distance,
       CAST(NULL AS DOUBLE) AS fare_amount, CAST(NULL AS DOUBLE) AS extra,
       CAST(NULL AS DOUBLE) AS tip_amount, CAST(NULL AS DOUBLE) AS total_amount"""

CONFORM_YELLOW_TRIPS_SQL = f"""
SELECT 'yellow-trip-data' AS trip_type, {_YEAR_SQL}, {_MONTH_SQL},
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(VendorID AS INTEGER) AS VendorID, CAST(PULocationID AS INTEGER) AS PULocationID,
       CAST(DOLocationID AS INTEGER) AS DOLocationID, CAST(passenger_count AS BIGINT) AS passenger_count,
       trip_distance, fare_amount, extra, tip_amount, total_amount
FROM yellow_trips
"""

CONFORM_GREEN_TRIPS_SQL = f"""
SELECT 'green-trip-data' AS trip_type, {_YEAR_SQL}, {_MONTH_SQL},
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       CAST(VendorID AS INTEGER) AS VendorID, CAST(PULocationID AS INTEGER) AS PULocationID,
       CAST(DOLocationID AS INTEGER) AS DOLocationID, CAST(passenger_count AS BIGINT) AS passenger_count,
       trip_distance, fare_amount, extra, tip_amount, total_amount
FROM green_trips
"""

CONFORM_FHV_TRIPS_SQL = f"""
SELECT 'fhv-trip-data' AS trip_type, {_YEAR_SQL}, {_MONTH_SQL},
       pickup_datetime, dropOff_datetime AS dropoff_datetime,
       CAST(0 AS INTEGER) AS VendorID, CAST(PUlocationID AS INTEGER) AS PULocationID,
       CAST(DOlocationID AS INTEGER) AS DOLocationID, {_NO_AMOUNTS_SQL}
FROM fhv_trips
"""

CONFORM_FHVHV_TRIPS_SQL = f"""
SELECT 'fhvhv-trip-data' AS trip_type, {_YEAR_SQL}, {_MONTH_SQL},
       pickup_datetime, dropoff_datetime,
       CAST(0 AS INTEGER) AS VendorID, CAST(PULocationID AS INTEGER) AS PULocationID,
       CAST(DOLocationID AS INTEGER) AS DOLocationID, {_NO_AMOUNTS_SQL}
FROM fhvhv_trips
"""

ALL_FEEDS_CONFORMED_SQL = " UNION ALL ".join(
    f"({q})" for q in (CONFORM_YELLOW_TRIPS_SQL, CONFORM_GREEN_TRIPS_SQL, CONFORM_FHV_TRIPS_SQL,
                       CONFORM_FHVHV_TRIPS_SQL)
)
