"""Feeds that stop sending files: bursts of uploads and the silence after each, from a notice stream.

The state holds one row per upload, so it grows with the files and not with the
trips. There is no watermark: a notice may come at any time and in any order, and
moves the bursts of its feed as if it had come in time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxilake.functions.keys import KEY_MONTH_PATTERN, decode_object_key, key_segment
from taxilake.streaming.dedup import UPLOAD_KEYS

NEW_BURST_DAYS = 7
OVERDUE_DAYS = 35

_DAY = 24 * 3600 * 1_000_000


def upload_times(notices: DataFrame) -> DataFrame:
    """First and last notice of every upload, of whatever kind."""
    key = decode_object_key(F.col("object_key")).alias("object_key")
    return notices.select("bucket", key, "sequencer", "event_time").groupBy(*UPLOAD_KEYS).agg(
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))


def upload_bursts(uploads: DataFrame, new_burst_days: int = NEW_BURST_DAYS, overdue_days: int = OVERDUE_DAYS) -> DataFrame:
    """Bursts of each feed's trip files, with the silence after them in days.

    An upload ``new_burst_days`` or more after the one before starts a burst. The last
    burst's silence lasts until the latest notice of all, and has not ended yet.
    """
    latest = F.lit(uploads.agg(F.max(F.unix_micros("last_event_time"))).first()[0]).cast("long")
    files = uploads.where(F.col("object_key").rlike(KEY_MONTH_PATTERN) & ~F.col("object_key").endswith("/")).select(
        key_segment(F.col("object_key"), 2).alias("trip_type"), F.unix_micros("first_event_time").alias("at"))
    order = Window.partitionBy("trip_type").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(order) >= new_burst_days * _DAY, F.lit(True))
    marked = files.withColumn("starts", starts.cast("int"))
    bursts = marked.withColumn("burst", F.sum("starts").over(order)).groupBy("trip_type", "burst").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("uploads"))
    after = F.lead("first").over(Window.partitionBy("trip_type").orderBy("first"))
    days = (F.coalesce("after", latest) - F.col("last")) / _DAY
    return bursts.withColumn("after", after).select(
        "trip_type", F.timestamp_micros("first").alias("burst_start"), F.timestamp_micros("last").alias("burst_end"), "uploads",
        days.alias("silent_days"), F.col("after").isNotNull().alias("resumed"), (days > overdue_days).alias("overdue"))


def start_silence_watch(notices: DataFrame, target: str, alerts: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the bursts at ``target`` up to date and write one alert per overdue silence.

    Alerts are appended to ``alerts``: the feed, the end of the burst before the silence
    and its length when it was noticed. A silence that has an alert gets no other, also
    after a restart with the same ``checkpoint`` or a repeated batch.
    """
    spark = notices.sparkSession

    def publish(batch: DataFrame, _batch_id: int) -> None:
        bursts = upload_bursts(batch).checkpoint()
        bursts.write.mode("overwrite").parquet(target)
        overdue = bursts.where("overdue").select("trip_type", "burst_end", "silent_days")
        try:
            overdue = overdue.join(spark.read.parquet(alerts), ["trip_type", "burst_end"], "left_anti")
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
        overdue.coalesce(1).write.mode("append").parquet(alerts)

    writer = upload_times(notices).writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
