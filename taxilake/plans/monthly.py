"""The monthly load: raw files of one or more feed-months into the stage table.

For every feed-month it reads all raw rows whose object key names the month
(every file, not only the newest), keeps the trips of the month, adds
duration and boroughs, runs the three trip checks, writes one validation CSV
per feed-month and appends the validation log, then replaces the month's
stage partition as a whole and registers it in the catalog. Any number of
feed-months run as one Spark job: the file month travels with every row, so
filters, joins and aggregates work on all months at once and shuffle once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taxilake.operators.joins import broadcast_if_small
from taxilake.operators.quality import verification_status
from taxilake.operators.summary import borough_pair_summary, finish_stage_rows
from taxilake.operators.trip_quality import trip_check_results, trip_partials
from taxilake.functions.keys import key_month, key_year
from taxilake.operators.trips import enrich, filter_located, filter_period, located_rule, period_rule
from taxilake.schemas import CONFORMED_SCHEMA, FEEDS, PARTITION_KEYS, Feed, feed_named
from taxilake.session import shared_folder
from taxilake.sources.feeds import (
    conform,
    feed_paths,
    raw_files,
    read_raw_files,
    read_table,
)
from taxilake.sources.stage import (
    FeedMonth,
    observed,
    read_stage,
    register_stage,
    replace_partitions,
    write_stage,
)
from taxilake.sources.validation_io import (
    append_validation_log,
    read_validation_csv,
    write_validation_csv,
)
from taxilake.sources.zones import borough_lookup, read_zone_text, typed_zones

MONTH_SCHEMA = StructType([StructField(k, StringType(), False) for k in PARTITION_KEYS])


@dataclass(frozen=True)
class TripLake:
    """Where a load reads and writes.

    ``feeds`` maps each feed to its raw table, or to several tables that differ
    in their files' layout; ``zones`` is the lookup file;
    ``stage`` the stage table root; ``results`` the validation CSV root;
    ``log`` the validation log table; ``table`` the catalog name of the stage
    table (not registered when None). With ``layout`` ``"tables"`` each feed
    path is a table whose rows carry ``object_key``; with ``"files"`` it is
    the lake root holding ``raw/<feed>/year=YYYY/month=MM/`` files.
    """

    feeds: dict[Feed, str | tuple[str, ...]]
    zones: str
    stage: str
    results: str
    log: str
    table: str | None = None
    layout: str = "tables"


def lake_for_files(root: str, zones: str, output: str, table: str | None = None,
                   feeds: Sequence[Feed] = FEEDS) -> TripLake:
    """A lake whose raw files live under ``<root>/raw/<feed>/year=YYYY/month=MM/``."""
    output = output.rstrip("/")
    return TripLake(
        feeds={feed: root for feed in feeds},
        zones=zones,
        stage=f"{output}/stage",
        results=f"{output}/validation-results",
        log=f"{output}/validation-log",
        table=table,
        layout="files",
    )


def feed_tables(lake: TripLake, feed: Feed) -> tuple[str, ...]:
    """The keyed tables of one feed."""
    tables = lake.feeds[feed]
    return (tables,) if isinstance(tables, str) else tuple(tables)


def lake_for(tables: str, output: str, table: str | None = None,
             feeds: Sequence[Feed] = FEEDS) -> TripLake:
    """A lake whose raw tables are ``<tables>/<feed table>.parquet`` and outputs live under ``output``."""
    tables = tables.rstrip("/")
    output = output.rstrip("/")
    return TripLake(
        feeds=feed_paths(tables, feeds),
        zones=f"{tables}/taxi_zones.parquet",
        stage=f"{output}/stage",
        results=f"{output}/validation-results",
        log=f"{output}/validation-log",
        table=table,
    )


@dataclass
class MonthlyRun:
    """What a load did: months asked for, months that got stage rows, statuses, counts."""

    months: list[FeedMonth]
    written: list[FeedMonth]
    status: list[tuple[str, str, str, str, bool]] = field(default_factory=list)
    counts: dict[str, int] = field(default_factory=dict)


def _month_filter(months: Iterable[FeedMonth]) -> Column:
    keys = sorted({"/".join(m) for m in months})
    return F.concat_ws("/", *[F.col(k) for k in PARTITION_KEYS]).isin(*keys)


def raw_trips(spark: SparkSession, lake: TripLake, months: Sequence[FeedMonth] | None = None,
              keys: Sequence[str] | None = None) -> DataFrame:
    """Conformed raw trips with their ``object_key``; fractional passenger counts are kept.

    Only the feed-months of ``months`` are read, and only the raw files named by
    ``keys``, where given. Tables get a predicate on ``object_key`` that Spark
    pushes to the Parquet reader; of raw files, only the named ones are opened.
    """
    frames = []
    for feed in lake.feeds:
        wanted = None if months is None else [(y, m) for name, y, m in months if name == feed.name]
        if wanted == []:
            continue
        if lake.layout == "files":
            files = raw_files(spark, lake.feeds[feed], feed, wanted)
            found = files.select("path", "object_key").collect()
            trips = read_raw_files(spark, feed, [r.path for r in found if keys is None or r.object_key in keys])
            frames += [trips] if trips is not None else []
            continue
        for path in feed_tables(lake, feed):
            raw = read_table(spark, path, feed)
            if wanted is not None:
                raw = raw.where(reduce(lambda a, b: a | b, [F.col("object_key").contains(f"year={y}/month={m}") for y, m in wanted]))
            if keys is not None:
                raw = raw.where(F.col("object_key").isin(*keys))
            frames.append(conform(raw, feed, keep_key=True, fractions=True))
    if not frames:
        return spark.createDataFrame([], StructType([*CONFORMED_SCHEMA.fields, StructField("object_key", StringType())]))
    # The pushed predicates already select the months' rows; the rows' own year
    # and month come from the same key.
    return reduce(DataFrame.unionByName, frames)


def named_months(spark: SparkSession, lake: TripLake) -> list[FeedMonth]:
    """Every feed-month named by a raw file key.

    On the file layout the keys come from a file listing; for keyed tables
    they are made distinct first (one partial row per key and task). Only
    distinct keys are parsed, and the list holds one entry per feed and
    month, so it is small however many trips there are.
    """
    def keys_of(feed: Feed) -> DataFrame:
        if lake.layout == "files":
            return raw_files(spark, lake.feeds[feed], feed).select("object_key")
        return reduce(DataFrame.union, [read_table(spark, path, feed).select("object_key") for path in feed_tables(lake, feed)])

    frames = [
        keys_of(feed).distinct()
        .select(F.lit(feed.name).alias("trip_type"),
                key_year(F.col("object_key")).alias("year"),
                key_month(F.col("object_key")).alias("month"))
        for feed in lake.feeds
    ]
    keys = reduce(lambda a, b: a.unionByName(b), frames)
    return sorted(tuple(r) for r in keys.where(F.col("year").isNotNull()).distinct().collect())


def zone_lookup(spark: SparkSession, lake: TripLake) -> DataFrame:
    """One borough per integer zone id."""
    return borough_lookup(typed_zones(read_zone_text(spark, lake.zones)))


def month_frame(spark: SparkSession, months: Sequence[FeedMonth]) -> DataFrame:
    """The feed-months of a run as a small DataFrame."""
    return spark.createDataFrame(list(months), MONTH_SCHEMA)


def trip_validation(spark: SparkSession, trips: DataFrame, months: Sequence[FeedMonth],
                    partials: DataFrame | None = None) -> DataFrame:
    """Result rows of the three trip checks for every listed feed-month.

    Every listed feed-month gets its seven rows, even without kept rows
    (their metrics are then null, a Failure). ``trips`` are the kept trips,
    which need their boroughs only where ``partials`` is not given.
    """
    partials = trip_partials(trips) if partials is None else partials
    return trip_check_results(partials, trips, month_frame(spark, months))


def validate_and_record(spark: SparkSession, results: DataFrame, months: Sequence[FeedMonth],
                        lake: TripLake, run_id: str, run_time: str) -> DataFrame:
    """Write the check results as one CSV file per feed-month and append the log.

    Returns the results as read back from the written files, typed, so later
    steps reuse the files instead of recomputing the checks.
    """
    write_validation_csv(results, lake.results)
    written = read_validation_csv(spark, lake.results).where(_month_filter(months))
    typed = written.withColumn("metric", F.col("metric").cast("double"))
    append_validation_log(typed, lake.log, run_id, run_time)
    return typed


def load_months(spark: SparkSession, lake: TripLake, months: Sequence[FeedMonth] | None,
                run_id: str, run_time: str) -> MonthlyRun:
    """Run the monthly load for ``months`` (every feed-month in the raw keys when None).

    The validation status is returned, never used to block the stage write.
    The run's step counts (raw, in-period, kept, enriched and vendor rows,
    stage rows, lookup rows) come from the passes the load makes anyway: an
    observation on the raw rows and the small partial aggregate.
    """
    discover = months is None and lake.layout == "tables"
    if months is None and not discover:
        months = named_months(spark, lake)
    for name, _, _ in months or []:
        # Without its raw files a feed would seem to have no trips, and its stage would be emptied.
        if feed_named(name) not in lake.feeds:
            raise ValueError(f"the lake holds no raw files of {name}")
    conformed = raw_trips(spark, lake, months)
    shared_folder(spark)
    steps = Observation("load_steps")
    in_period = F.coalesce(period_rule(), F.lit(False))
    named = F.when(F.col("year").isNotNull(), F.struct(*PARTITION_KEYS))
    metrics = [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(in_period).alias("period_rows"),
        F.count_if(in_period & located_rule()).alias("kept_rows"),
        # The feed-months named by raw keys: one entry per month, so small.
        F.collect_set(named).alias("months"),
    ]
    watched = conformed.observe(steps, *metrics)
    # The lookup is tiny; materialising it once lets the size check, both
    # joins and every later pass reuse it instead of re-reading the file.
    lookup = zone_lookup(spark, lake).checkpoint()
    enriched = enrich(watched, lookup)
    # One pass over the trips yields the stage sums and the check counts per
    # borough pair; the result is small and is written to the shared folder
    # once, so the checks, the stage write and the run counts reuse it.
    partials = trip_partials(enriched).checkpoint()
    step_counts = observed(steps, conformed, *metrics)
    if discover:
        months = [tuple(m) for m in step_counts["months"]]
    months = sorted({(t, y, m) for t, y, m in months})
    # The duplicates check needs the keys of the kept trips only, not their boroughs.
    kept = filter_located(filter_period(conformed))
    results = trip_validation(spark, kept, months, partials)
    recorded = validate_and_record(spark, results, months, lake, run_id, run_time)
    status = [tuple(r) for r in verification_status(recorded).collect()]
    written = replace_partitions(spark, finish_stage_rows(partials), lake.stage, months)
    if lake.table:
        register_stage(spark, lake.table, lake.stage)
    totals = partials.agg(F.sum("_rows").alias("enriched_rows"),
                          F.sum("total_trips").alias("vendor_rows"),
                          F.count(F.lit(1)).alias("stage_rows")).first()
    counts = {k: v for k, v in step_counts.items() if k != "months"}
    counts.update({k: v or 0 for k, v in totals.asDict().items()})
    counts["zone_rows"] = read_zone_text(spark, lake.zones).count()
    return MonthlyRun(months, written, status, counts)


def run_month(spark: SparkSession, lake: TripLake, trip_type: str, year: str, month: str,
              run_id: str, run_time: str) -> MonthlyRun:
    """The monthly load of one feed-month."""
    feed_named(trip_type)
    return load_months(spark, lake, [(trip_type, year, month)], run_id, run_time)


def backfill(spark: SparkSession, lake: TripLake, run_id: str, run_time: str) -> MonthlyRun:
    """Rebuild the stage partitions of every feed-month named by the raw files."""
    return load_months(spark, lake, None, run_id, run_time)


def fresh_stage(spark: SparkSession, conformed: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage rows of ``conformed`` trips, and the feed-months that the raw keys name, from one pass.

    A month without kept rows is named, but has no rows. Both results are small
    and stored, so later steps do not read the trips again.
    """
    shared_folder(spark)
    seen = Observation("named_months")
    named = F.collect_set(F.when(F.col("year").isNotNull(), F.struct(*PARTITION_KEYS))).alias("months")
    rows = borough_pair_summary(enrich(conformed.observe(seen, named), lookup)).checkpoint()
    return rows, month_frame(spark, [tuple(m) for m in observed(seen, conformed, named)["months"]])


def merge_history(history: DataFrame, fresh: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stage history with the feed-months of ``rebuilt`` replaced by the rows of ``fresh``.

    This is the rule of the load: a rebuilt partition is replaced as a whole, and
    is empty afterwards if it has no fresh rows.
    """
    kept = history.join(broadcast_if_small(rebuilt), list(PARTITION_KEYS), "left_anti")
    return kept.unionByName(fresh.select(*history.columns))


def compare_with_history(history: DataFrame, fresh: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Freshly built stage rows next to the stored rows they would replace.

    Only the feed-months of ``rebuilt`` are compared, as a merge replaces
    exactly those. ``change`` is ``new`` (pair only in the fresh rows),
    ``dropped`` (only in history), ``changed`` (any stored measure differs)
    or ``same``. Run before :func:`merge_history` to review restatements.
    """
    keys = [*PARTITION_KEYS, "PUBorough", "DOBorough"]
    measures = [c for c in history.columns if c not in keys]
    old = history.join(broadcast_if_small(rebuilt), list(PARTITION_KEYS), "left_semi")
    o = old.select(*[F.col(k).alias(f"o_{k}") for k in keys],
                   *[F.col(m).alias(f"o_{m}") for m in measures], F.lit(True).alias("o_seen"))
    n = fresh.select(*[F.col(k).alias(f"n_{k}") for k in keys],
                     *[F.col(m).alias(f"n_{m}") for m in measures], F.lit(True).alias("n_seen"))
    cond = reduce(lambda a, b: a & b, [o[f"o_{k}"].eqNullSafe(n[f"n_{k}"]) for k in keys])
    joined = o.join(n, cond, "full_outer")
    differs = reduce(lambda a, b: a | b, [~F.col(f"o_{m}").eqNullSafe(F.col(f"n_{m}"))
                                          for m in measures])
    change = (F.when(F.col("o_seen").isNull(), F.lit("new"))
              .when(F.col("n_seen").isNull(), F.lit("dropped"))
              .when(differs, F.lit("changed")).otherwise(F.lit("same")))
    return joined.select(
        *[F.coalesce(F.col(f"n_{k}"), F.col(f"o_{k}")).alias(k) for k in keys],
        F.col("o_total_trips").alias("history_trips"),
        F.col("n_total_trips").alias("fresh_trips"),
        F.col("o_avg_total_amount").alias("history_avg_total_amount"),
        F.col("n_avg_total_amount").alias("fresh_avg_total_amount"),
        change.alias("change"),
    )


def seed_stage(history: DataFrame, lake: TripLake) -> None:
    """Write stage history into the lake's stage root, partitioned like every load."""
    write_stage(history, lake.stage)


def stage_after(spark: SparkSession, lake: TripLake) -> DataFrame:
    """The stage table as it stands."""
    return read_stage(spark, lake.stage)
