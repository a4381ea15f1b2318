"""File-arrival notices: object-created events for the raw area of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.keys import decode_object_key, key_file_name, key_month, key_segment, key_year
from taxilake.schemas import ARRIVALS_SCHEMA, FEED_NAMES, PARTITION_KEYS


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Arrival notices as a batch table."""
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(path)


def read_arrivals_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrival notices as a stream of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def parse_arrival_keys(notices: DataFrame) -> DataFrame:
    """Each notice with its decoded key, feed, file month and file name.

    ``valid`` is true when the decoded key holds ``year=dddd/month=dd``; then
    ``year`` and ``month`` are the first such match, else both null.
    """
    decoded = decode_object_key(F.col("object_key"))
    return notices.select(
        "message_id", "event_time", "bucket", "sequencer",
        decoded.alias("object_key_decoded"),
    ).select(
        "*",
        key_segment(F.col("object_key_decoded"), 2).alias("trip_type"),
        key_year(F.col("object_key_decoded")).alias("year"),
        key_month(F.col("object_key_decoded")).alias("month"),
        key_file_name(F.col("object_key_decoded")).alias("file_name"),
    ).withColumn("valid", F.col("year").isNotNull())


def arrival_worklist(parsed: DataFrame) -> DataFrame:
    """Distinct feed-months named by usable notices, with file and notice counts.

    ``files`` counts distinct (bucket, key) whose file name is non-empty
    (folder markers are not files); ``notices`` counts usable notices,
    repeated deliveries included.
    """
    usable = parsed.where("valid")
    is_file = F.col("file_name") != ""
    return usable.groupBy(*PARTITION_KEYS).agg(
        F.count_distinct(F.when(is_file, F.col("bucket")), F.when(is_file, F.col("object_key_decoded")))
        .alias("files"),
        F.count(F.lit(1)).alias("notices"),
        F.max("event_time").alias("last_event_time"),
    )


def runnable(parsed: DataFrame) -> DataFrame:
    """Notices that name a known feed and a file month: those that start a monthly load."""
    return parsed.where(F.col("valid") & F.col("trip_type").isin(*FEED_NAMES))


def skipped(parsed: DataFrame) -> DataFrame:
    """Notices that start no load, with their keys and the reason."""
    reason = (F.when(~F.col("valid"), F.lit("no year=YYYY/month=MM in key"))
              .otherwise(F.lit("not a trip feed")))
    return parsed.where(~(F.col("valid") & F.coalesce(F.col("trip_type").isin(*FEED_NAMES), F.lit(False)))) \
        .select("message_id", "event_time", "bucket", "object_key_decoded", reason.alias("reason"))
