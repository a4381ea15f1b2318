"""The stage from stored totals of each raw file, so that a changed file costs only its own trips.

Every update lists the raw files and compares them with the list of the last one.
New and changed files are read once; their sums and counts per borough pair are
stored under the update's number. The new list says for each file which update
holds its totals. The feed-months of new, changed and removed files are then added
up again from the totals of all their files, and replaced in the stage.

The list is written last. An update that stops before that leaves the old list in
force, and the next one does its work again; totals that no list names count nowhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.keys import key_month, key_year
from taxilake.operators.summary import GROUP_KEYS, finish_stage_rows, stage_aggregates
from taxilake.operators.trips import enrich
from taxilake.plans.monthly import TripLake, feed_tables, raw_trips, zone_lookup
from taxilake.schemas import PARTITION_KEYS, TRIP_MEASURES
from taxilake.session import shared_folder
from taxilake.sources.feeds import raw_files, read_table
from taxilake.sources.stage import FeedMonth, replace_partitions

SUMMED = ("trip_distance", "passenger_count", "fare_amount", "extra", "tip_amount", "total_amount")
_FILES = "object_key string, trip_type string, stamp string, update_no int"


@dataclass(frozen=True)
class StageUpdate:
    """What an update found: the files it read, those that are gone, and the months it replaced."""

    read: list[str]
    removed: list[str]
    months: list[FeedMonth]


def listed_files(spark: SparkSession, lake: TripLake) -> DataFrame:
    """Every raw file of the lake with a stamp that changes when its content does.

    For files it is their size and time of change. The files of keyed tables have
    neither, so it is the number of their rows and a sum over hashes of what trips use.
    """
    frames = []
    for feed in lake.feeds:
        if lake.layout == "files":
            files = raw_files(spark, lake.feeds[feed], feed).select(
                "object_key", F.concat_ws(" ", "length", F.unix_micros("modificationTime")).alias("stamp"))
            frames.append(files.withColumn("trip_type", F.lit(feed.name)))
            continue
        for path in feed_tables(lake, feed):
            raw = read_table(spark, path, feed)
            used = {feed.pickup.lower(), feed.dropoff.lower(), *[name.lower() for name, _ in TRIP_MEASURES]}
            values = [F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in raw.columns if c.lower() in used]
            content = F.sum(F.xxhash64(F.concat_ws("|", *values)).cast("decimal(38,0)"))
            frames.append(raw.groupBy("object_key").agg(F.concat_ws(" ", F.count(F.lit(1)), content).alias("stamp"))
                          .withColumn("trip_type", F.lit(feed.name)))
    files = frames[0]
    for frame in frames[1:]:
        files = files.unionByName(frame)
    return files


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema or "list_no int")


def file_list(spark: SparkSession, store: str) -> tuple[DataFrame, int]:
    """The files of the last finished update, and its number (0 before the first)."""
    lists = _read(spark, f"{store}/files", _FILES + ", list_no int")
    last = lists.agg(F.max("list_no")).first()[0] or 0
    return lists.where(F.col("list_no") == last).drop("list_no"), last


def _totals_of(spark: SparkSession, store: str, files: DataFrame) -> DataFrame:
    """Stored totals of ``files``, each from the update that read it last."""
    totals = spark.read.parquet(f"{store}/totals")
    return totals.join(files.select("object_key", "update_no"), ["object_key", "update_no"])


def update_stage(spark: SparkSession, lake: TripLake, store: str) -> StageUpdate:
    """Bring the lake's stage up to date with its raw files, reading only those that changed.

    ``store`` holds the totals and lists of files. Each touched feed-month is replaced
    as a whole; one without kept trips is emptied. Without changes nothing is written.
    Files whose key names no month have totals, but no place in the stage.
    """
    shared_folder(spark)
    known, last = file_list(spark, store)
    before = known.select("object_key", F.col("trip_type").alias("old_type"), F.col("stamp").alias("old_stamp"), "update_no")
    both = listed_files(spark, lake).join(before, "object_key", "full_outer").checkpoint()
    is_new = F.col("stamp").isNotNull() & ~F.col("stamp").eqNullSafe(F.col("old_stamp"))
    is_gone = F.col("stamp").isNull()
    touched = both.where(is_new | is_gone).select(
        "object_key", is_gone.alias("gone"), F.coalesce("trip_type", "old_type").alias("trip_type"),
        key_year(F.col("object_key")).alias("year"), key_month(F.col("object_key")).alias("month")).collect()
    if not touched:
        return StageUpdate([], [], [])
    changed = sorted(r.object_key for r in touched if not r.gone)
    months = sorted({(r.trip_type, r.year, r.month) for r in touched if r.year})
    number = last + 1
    # On the first update every file is read, and needs no naming.
    trips = enrich(raw_trips(spark, lake, keys=changed if last else None), zone_lookup(spark, lake), keep=["object_key"])
    totals = trips.groupBy("object_key", *GROUP_KEYS).agg(F.count(F.lit(1)).alias("kept_rows"), *stage_aggregates())
    totals.write.mode("overwrite").parquet(f"{store}/totals/update_no={number}")

    files = both.where(~is_gone).select("object_key", "trip_type", "stamp", F.when(is_new, number).otherwise(F.col("update_no")).alias("update_no"))
    own = F.concat_ws("/", *PARTITION_KEYS).isin(["/".join(m) for m in months])
    added = [c for c in totals.columns if c not in ("object_key", "kept_rows", *GROUP_KEYS)]
    stage = _totals_of(spark, store, files).where(own).groupBy(*GROUP_KEYS).agg(*[F.sum(c).alias(c) for c in added])
    replace_partitions(spark, finish_stage_rows(stage), lake.stage, months)
    files.coalesce(1).write.mode("overwrite").parquet(f"{store}/files/list_no={number}")
    return StageUpdate(changed, sorted(r.object_key for r in touched if r.gone), months)


def file_totals(spark: SparkSession, store: str) -> DataFrame:
    """Exact totals per raw file and borough pair, as the last update left them.

    Sums are null without a value to add; ``duration_seconds`` adds whole seconds.
    """
    files, _ = file_list(spark, store)

    def measure(name: str) -> list[Column]:
        return [(F.col(f"s_{name}") / 100).alias(f"{name}_sum"), F.col(f"n_{name}").alias(f"{name}_count")]

    return _totals_of(spark, store, files).select(
        "object_key", "PUBorough", "DOBorough", "kept_rows", "total_trips", F.col("s_trip_duration").alias("duration_seconds"),
        *[c for name in SUMMED for c in measure(name)])
