"""Streaming de-duplication of arrival notices into one row per upload.

An upload is (bucket, decoded key, sequencer): repeated deliveries of one
upload share the sequencer. The aggregation state holds one row per upload,
which grows with the number of files, not with the number of trips. There is
no watermark, so late and out-of-order notices are never dropped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxilake.functions.keys import decode_object_key

UPLOAD_KEYS = ("bucket", "object_key", "sequencer")


def uploads(notices: DataFrame) -> DataFrame:
    """One row per upload: earliest event time, least message id at that time, deliveries."""
    first = F.min(F.struct("event_time", "message_id"))
    return (
        notices.select("bucket", decode_object_key(F.col("object_key")).alias("object_key"),
                       "sequencer", "event_time", "message_id")
        .groupBy(*UPLOAD_KEYS)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries"))
        .select(*UPLOAD_KEYS, F.col("_first.event_time").alias("first_event_time"),
                F.col("_first.message_id").alias("first_message_id"), "deliveries")
    )


def start_dedup(notices: DataFrame, target: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Maintain the upload table at ``target`` (Parquet) from a notice stream.

    Each batch emits the full, current upload table (complete mode); it
    overwrites ``target`` only when ``target`` does not already hold exactly
    these rows. A replayed batch writes the same table again, so nothing is
    double counted, and a half-written target is repaired by the replay.
    Restart with the same ``checkpoint``.
    """
    spark = notices.sparkSession

    def publish(batch: DataFrame, _batch_id: int) -> None:
        current = batch.checkpoint()
        try:
            stored = spark.read.parquet(target)
            same = current.exceptAll(stored).isEmpty() and stored.exceptAll(current).isEmpty()
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            same = False
        if not same:
            current.write.mode("overwrite").parquet(target)

    writer = (uploads(notices).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
