"""Arrival-triggered ingest: run the monthly load for every feed-month a notice announces.

Notices are read as a stream. Each micro-batch lists the distinct feed-months
its notices name (a handful of rows), records the notices it skips, and runs
one monthly load for all of them, reading every raw row of those months. A
replayed batch recomputes the same months from the same raw rows and
replaces the same partitions, so replays leave the stage unchanged; log ids
derive from the batch id, so replayed log entries can be collapsed. No
watermark is used: a notice for an old month may arrive at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taxilake.plans.monthly import TripLake, load_months
from taxilake.schemas import PARTITION_KEYS
from taxilake.sources.arrivals import parse_arrival_keys, runnable, skipped


def ingest_batch(spark: SparkSession, lake: TripLake, notices: DataFrame, batch_id: int,
                 run_id: str, run_time: str, skipped_path: str) -> None:
    """Handle one micro-batch of notices (also usable on a batch DataFrame)."""
    parsed = parse_arrival_keys(notices)
    # One folder per batch, so that a replayed batch replaces what it wrote before.
    skipped(parsed).write.mode("overwrite").parquet(f"{skipped_path}/batch={batch_id}")
    months = [tuple(r) for r in runnable(parsed).select(*PARTITION_KEYS).distinct().collect()]
    if months:
        load_months(spark, lake, months, f"{run_id}-{batch_id}", run_time)


def start_ingest(spark: SparkSession, notices: DataFrame, lake: TripLake, checkpoint: str,
                 skipped_path: str, run_id: str, run_time: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops after the notices present now.

    Restarting with the same ``checkpoint`` resumes after the last finished
    batch and handles only new notices.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, lake, batch, batch_id, run_id, run_time, skipped_path)

    writer = notices.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
