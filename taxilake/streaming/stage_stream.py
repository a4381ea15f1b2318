"""Continuous stage aggregation while raw trip rows stream in.

Raw rows of one feed are conformed, filtered and joined to the (static,
broadcast) zone lookup, then aggregated into exact partial sums per stage
row. The state holds one row per feed-month and borough pair. Each batch
emits the whole (small) table in complete mode; only the feed-months whose
rows differ from the stored partitions are rewritten, each as a whole, so a
batch that adds trips to one month rewrites one partition. Rows of an old
month that arrive late update that month. No watermark is used, so no row is
dropped for lateness. Because the state store, not the stored table, is the
source of truth, a replayed or half-written batch is repaired by the next
run of the same batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taxilake.operators.summary import finish_stage_rows, stage_partials
from taxilake.operators.trips import enrich
from taxilake.schemas import PARTITION_KEYS, STAGE_SCHEMA, Feed
from taxilake.sources.feeds import conform
from taxilake.sources.stage import read_stage, write_stage


def _stored(spark: SparkSession, stage_root: str) -> DataFrame:
    try:
        return read_stage(spark, stage_root)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], STAGE_SCHEMA)
        raise


def changed_months(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed-months whose rows differ between ``rows`` and ``stored`` (of the same feeds)."""
    keys = list(PARTITION_KEYS)
    feeds = rows.select("trip_type").distinct()
    same_feeds = stored.join(feeds, "trip_type", "left_semi")
    differ = rows.exceptAll(same_feeds).unionByName(same_feeds.exceptAll(rows))
    return differ.select(*keys).distinct()


def publish_stage(spark: SparkSession, partials: DataFrame, stage_root: str) -> None:
    """Write the stage rows of the feed-months that changed; leave the others' files alone."""
    rows = finish_stage_rows(partials).checkpoint()
    months = changed_months(rows, _stored(spark, stage_root)).checkpoint()
    write_stage(rows.join(months, list(PARTITION_KEYS), "left_semi"), stage_root)


def start_stage_stream(spark: SparkSession, raw_rows: DataFrame, feed: Feed, lookup: DataFrame,
                       stage_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``stage_root`` from a stream of raw rows of ``feed``."""
    partials = stage_partials(enrich(conform(raw_rows, feed), lookup))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        publish_stage(spark, batch, stage_root)

    writer = (partials.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
