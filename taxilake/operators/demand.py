"""Demand and fleet reports over enriched trips: routes, hours, trips under way, typical trips.

Each report first counts trips per small key (a zone pair, an hour, an instant or
a measured value), combining in the tasks that read them. The ordered steps run
over those counts, so a borough that holds most trips does not gather them in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.exact import hundredths, rounded_ratio
from taxilake.operators.joins import broadcast_if_small
from taxilake.session import shared_folder

TOP_ROUTES = 10
WEEK_HOURS = 168
# One in so many values is left out at either end of a typical mean.
TRIM_SHARE = 100

_GROUP = ("trip_type", "PUBorough")
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def busiest_routes(enriched: DataFrame, zones: DataFrame, top: int = TOP_ROUTES) -> DataFrame:
    """The ``top`` zone-to-zone routes of each feed and pickup borough, with zone names.

    Ties go to the lower pickup, then dropoff zone id. ``share`` is the route's
    part of all the borough's trips. ``zones`` is the typed lookup; an unknown
    id has no name.
    """
    routes = enriched.groupBy(*_GROUP, "PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    group = Window.partitionBy(*_GROUP)
    ranked = routes.select(
        "*",
        F.row_number().over(group.orderBy(F.desc("trips"), "PULocationID", "DOLocationID")).alias("route_rank"),
        (F.col("trips") / F.sum("trips").over(group)).alias("share"),
    ).where(F.col("route_rank") <= top)
    names = broadcast_if_small(
        zones.where("LocationID is not null").groupBy("LocationID").agg(F.min("Zone").alias("Zone")))
    for side in ("PU", "DO"):
        named = names.select(F.col("LocationID").alias(f"{side}LocationID"), F.col("Zone").alias(f"{side}Zone"))
        ranked = ranked.join(named, f"{side}LocationID", "left")
    return ranked.select(*_GROUP, "route_rank", "PULocationID", "DOLocationID", "PUZone", "DOZone", "trips", "share")


def hourly_demand(enriched: DataFrame) -> DataFrame:
    """Trips per feed, pickup borough and clock hour, with the same hour a week earlier.

    Every borough of a feed has a row for each hour from the feed's first pickup
    hour to its last. ``trips_week_before`` is null where that hour lies before
    the first.
    """
    shared_folder(enriched.sparkSession)
    micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, pickup_datetime)")
    counts = enriched.groupBy(*_GROUP, F.floor(micros / 3_600_000_000).cast("int").alias("_hour")).agg(
        F.count(F.lit(1)).alias("trips")).checkpoint()
    feed = Window.partitionBy("trip_type")
    spans = counts.groupBy(*_GROUP).agg(F.min("_hour").alias("_first"), F.max("_hour").alias("_last")).select(
        *_GROUP, F.min("_first").over(feed).alias("_first"), F.max("_last").over(feed).alias("_last"))
    empty = spans.select(*_GROUP, F.explode(F.sequence("_first", "_last")).alias("_hour"), F.lit(0).cast("long").alias("trips"))
    hours = counts.unionByName(empty).groupBy(*_GROUP, "_hour").agg(F.sum("trips").alias("trips"))
    return hours.select(
        *_GROUP,
        F.expr(f"timestampadd(HOUR, _hour, {_EPOCH})").alias("hour"),
        "trips",
        F.lag("trips", WEEK_HOURS).over(Window.partitionBy(*_GROUP).orderBy("_hour")).alias("trips_week_before"),
    )


def peak_under_way(enriched: DataFrame) -> DataFrame:
    """The most trips under way at once per feed, pickup borough and day of pickup.

    A trip is under way from its pickup until just before its dropoff; one that
    does not end after it starts is left out. Trips that began on earlier days
    count. ``peak_time`` is the day's earliest instant with the peak, midnight
    included. Changes are summed per instant first, and each day starts from
    the balance of the days before it.
    """
    shared_folder(enriched.sparkSession)

    def change(at: str, delta: int, started: int):
        return F.struct(F.expr(at).alias("at"), F.lit(delta).alias("delta"), F.lit(started).alias("started"))

    changes = enriched.where("dropoff_datetime > pickup_datetime").select(*_GROUP, F.inline(F.array(
        change("pickup_datetime", 1, 1),
        change("dropoff_datetime", -1, 0),
        change("cast(cast(pickup_datetime as date) as timestamp_ntz)", 0, 0),
    )))
    instants = changes.groupBy(*_GROUP, "at").agg(
        F.sum("delta").alias("delta"), F.sum("started").alias("started")).withColumn(
        "day", F.col("at").cast("date")).checkpoint()
    days = instants.groupBy(*_GROUP, "day").agg(F.sum("delta").alias("net"), F.sum("started").alias("trips_started"))
    earlier = Window.partitionBy(*_GROUP).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum("net").over(earlier), F.lit(0))).where("trips_started > 0")
    within = Window.partitionBy(*_GROUP, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    highest = instants.withColumn("risen", F.sum("delta").over(within)).groupBy(*_GROUP, "day").agg(
        F.min(F.struct((-F.col("risen")).alias("fallen"), "at")).alias("peak"))
    d, h = days.alias("d"), highest.alias("h")
    same = (F.col("d.trip_type") == F.col("h.trip_type")) & F.col("d.PUBorough").eqNullSafe(F.col("h.PUBorough")) & (
        F.col("d.day") == F.col("h.day"))
    return d.join(h, same).select(
        "d.trip_type", "d.PUBorough", "d.day", "trips_started",
        (F.col("before") - F.col("peak.fallen")).alias("peak_trips"), F.col("peak.at").alias("peak_time"))


def typical_measures(enriched: DataFrame) -> DataFrame:
    """Trimmed mean distance and duration (minutes) per feed and borough pair.

    Of a group's n values, the floor(n / 100) lowest and highest are left out,
    for each measure on its own. Means are exact and rounded half away from zero
    to 2 places. Values are counted before they are ordered, so a group's window
    holds its distinct distances or seconds, not its trips.
    """
    keys = (*_GROUP, "DOBorough")
    cells = F.array(
        F.struct(F.lit("distance").alias("measure"), hundredths(F.col("trip_distance")).alias("value")),
        F.struct(F.lit("duration").alias("measure"), F.round(F.col("trip_duration") * 60).cast("long").alias("value")),
    )
    counts = enriched.select(*keys, F.inline(cells)).groupBy(*keys, "measure", "value").agg(F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy(*keys, "measure")
    order = group.orderBy(F.asc_nulls_last("value")).rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.select(
        "*", F.sum("rows").over(order).alias("upto"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))).over(group), F.lit(0)).alias("n"))
    cut = F.floor(F.col("n") / TRIM_SHARE)
    kept = F.greatest(F.lit(0), F.least("upto", F.col("n") - cut) - F.greatest(F.col("upto") - F.col("rows"), cut))
    placed = placed.withColumn("kept", F.when(F.col("value").isNotNull(), kept))

    def mean(measure: str, unit: int):
        of = F.col("measure") == measure
        return rounded_ratio(F.sum(F.when(of, F.col("value") * F.col("kept"))), F.sum(F.when(of, F.col("kept"))) * unit)

    return placed.groupBy(*keys).agg(
        F.sum(F.when(F.col("measure") == "distance", F.col("rows"))).alias("trips"),
        mean("distance", 100).alias("typical_distance"),
        mean("duration", 60).alias("typical_duration"))
