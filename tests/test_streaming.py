"""Streaming jobs: restart from a checkpoint, replays, and equality with the batch result."""

import os
import tempfile

from pyspark.sql import functions as F

from taxilake.plans import jobs
from taxilake.plans.monthly import lake_for
from taxilake.sources.arrivals import read_arrivals_stream
from taxilake.sources.stage import read_stage
from taxilake.streaming.dedup import start_dedup, uploads
from taxilake.streaming.ingest import start_ingest


def _split_notices(spark, sf001, folder):
    notices = spark.read.parquet(f"{sf001}/trip_arrivals.parquet")
    cut = notices.agg(F.percentile_approx("event_time", 0.5)).first()[0]
    notices.where(F.col("event_time") <= cut).coalesce(1).write.parquet(f"{folder}/part=1")
    return notices, cut


def test_dedup_restart_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="taxilake-dedup-")
    notices, cut = _split_notices(spark, sf001, f"{work}/in")
    def stream():
        return read_arrivals_stream(spark, f"{work}/in")

    start_dedup(stream(), f"{work}/out", f"{work}/ckpt").awaitTermination()
    notices.where(F.col("event_time") > cut).coalesce(1).write.parquet(f"{work}/in/part=2")
    start_dedup(stream(), f"{work}/out", f"{work}/ckpt").awaitTermination()
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    got = sorted(map(tuple, spark.read.parquet(f"{work}/out").collect()), key=key)
    want = sorted(map(tuple, uploads(notices).collect()), key=key)
    assert got == want


def test_ingest_restart_handles_new_notices_only(spark, sf001):
    work = tempfile.mkdtemp(prefix="taxilake-ingest-")
    notices, cut = _split_notices(spark, sf001, f"{work}/in")
    lake = lake_for(sf001, f"{work}/lake")
    def stream():
        return read_arrivals_stream(spark, f"{work}/in")

    start_ingest(spark, stream(), lake, f"{work}/ckpt", f"{work}/skipped", "run", "t").awaitTermination()
    first = read_stage(spark, lake.stage).select("trip_type", "year", "month").distinct().count()
    logged = spark.read.parquet(lake.log).count()
    notices.where(F.col("event_time") > cut).coalesce(1).write.parquet(f"{work}/in/part=2")
    start_ingest(spark, stream(), lake, f"{work}/ckpt", f"{work}/skipped", "run", "t").awaitTermination()
    stage = read_stage(spark, lake.stage)
    assert stage.select("trip_type", "year", "month").distinct().count() >= first
    # The second start saw only the new notices: its log entries cover only their months.
    assert spark.read.parquet(lake.log).count() > logged
    skipped = spark.read.parquet(f"{work}/skipped")
    assert skipped.where(F.col("object_key_decoded").contains("taxi_zone_lookup")).count() == 1


def test_replayed_ingest_batch_leaves_stage_unchanged(spark, sf001):
    from taxilake.sources.arrivals import read_arrivals
    from taxilake.streaming.ingest import ingest_batch

    work = tempfile.mkdtemp(prefix="taxilake-replay-")
    lake = lake_for(sf001, f"{work}/lake")
    notices = read_arrivals(spark, f"{sf001}/trip_arrivals.parquet").where(
        F.col("object_key").contains("yellow"))
    ingest_batch(spark, lake, notices, 0, "run", "t", f"{work}/skipped")
    first = sorted(map(str, read_stage(spark, lake.stage).collect()))
    ingest_batch(spark, lake, notices, 0, "run", "t", f"{work}/skipped")
    assert sorted(map(str, read_stage(spark, lake.stage).collect())) == first
    log = spark.read.parquet(lake.log)
    assert log.select("ValidationID").distinct().count() * 2 == log.count()


def test_stage_stream_restart_equals_batch(spark, sf001):
    from taxilake.operators.summary import borough_pair_summary
    from taxilake.operators.trips import enrich
    from taxilake.schemas import YELLOW
    from taxilake.sources.feeds import conform
    from taxilake.sources.zones import borough_lookup, read_zone_text, typed_zones
    from taxilake.streaming.stage_stream import start_stage_stream

    work = tempfile.mkdtemp(prefix="taxilake-stagestream-")
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    keys = sorted(r[0] for r in yellow.select("object_key").distinct().collect())
    lookup = borough_lookup(typed_zones(read_zone_text(spark, f"{sf001}/taxi_zones.parquet")))

    def run():
        rows = spark.readStream.schema(YELLOW.schema).parquet(f"{work}/in")
        start_stage_stream(spark, rows, YELLOW, lookup, f"{work}/stage", f"{work}/ckpt").awaitTermination()

    # The oldest file arrives last, so a late month updates rows already written.
    order = keys[1:] + keys[:1]
    for i, key in enumerate(order[:-1]):
        yellow.where(F.col("object_key") == key).coalesce(1).write.parquet(f"{work}/in/f={i}")
    run()
    stage_files = {}
    for folder, _, names in os.walk(f"{work}/stage"):
        for name in names:
            stage_files[os.path.join(folder, name)] = os.stat(os.path.join(folder, name)).st_mtime_ns
    late = order[-1]
    yellow.where(F.col("object_key") == late).coalesce(1).write.parquet(f"{work}/in/f=last")
    run()
    # Rows of the late file change few months; partitions of the others keep their files.
    kept = [p for p, t in stage_files.items()
            if os.path.exists(p) and os.stat(p).st_mtime_ns == t]
    assert kept
    got = read_stage(spark, f"{work}/stage")
    want = borough_pair_summary(enrich(conform(yellow, YELLOW), lookup))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streaming_jobs_read_tables_of_several_files(spark, sf001):
    tables = tempfile.mkdtemp(prefix="taxilake-folders-")
    for name in os.listdir(sf001):
        os.symlink(f"{sf001}/{name}", f"{tables}/{name}")
    for name in ("trip_arrivals", "yellow_trips"):
        os.unlink(f"{tables}/{name}.parquet")
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    for job in (jobs.arrivals_dedup_stream, jobs.stage_stream_aggregate):
        one, several = (sorted(map(str, job(spark, folder).drop("first_seen").collect())) for folder in (sf001, tables))
        assert one and one == several
