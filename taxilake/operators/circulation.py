"""Where cabs gather when each waits for its next trip where the last one ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.operators.joins import BROADCAST_ROW_LIMIT
from taxilake.session import shared_folder

# Chance that a cab's next trip starts where its last one ended.
STAY = 0.85
# Largest relative error of a zone's share.
LARGEST_ERROR = 1e-7
TRIPS_PER_PASS = 8
# What the first shares still weigh after so many trips, 0.85 ** 304, is lost in rounding.
MOST_TRIPS = 304

# Stands for cabs whose next trip may start anywhere; outside the range of zone ids.
_ANYWHERE = 1 << 32


def gathering_zones(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """Each zone's share of pickups next to its share of cabs in the long run, per feed.

    A cab's next trip starts where the last one ended with chance :data:`STAY`.
    Otherwise, and always where the feed has no pickup, it starts like any trip of the
    feed. Trips from a zone end as the feed's trips from there do. ``cab_share`` is the
    share of trips that end in the zone once it no longer changes from trip to trip.

    Trips are first counted per zone pair; each pass then moves the shares along the
    pairs for a few trips. Another pass follows until none changes a zone's share by more
    than the error times what the zone gets from cabs that start anywhere; that bounds the
    relative error of every share, however small. ``zones`` is the typed
    lookup; an unknown id has neither borough nor name.
    """
    shared_folder(enriched.sparkSession)
    routes = enriched.groupBy("trip_type", F.col("PULocationID").cast("long").alias("source"), F.col("DOLocationID").cast("long").alias("zone")).agg(
        F.count(F.lit(1)).alias("trips")).checkpoint()
    totals = routes.groupBy("trip_type").agg(F.sum("trips").alias("total"))
    ends = F.array(F.struct(F.col("source").alias("at"), F.col("trips").alias("begun"), F.lit(0).alias("ended")),
                   F.struct(F.col("zone").alias("at"), F.lit(0).alias("begun"), F.col("trips").alias("ended")))
    known = routes.select("trip_type", F.inline(ends)).groupBy("trip_type", F.col("at").alias("zone")).agg(
        F.sum("begun").alias("begun"), F.sum("ended").alias("ended")).join(totals, "trip_type").select(
        "trip_type", "zone", "begun", (F.col("begun") / F.col("total")).alias("start_share"), (F.col("ended") / F.col("total")).alias("end_share")).checkpoint()

    begun = known.where("begun > 0").select("trip_type", F.col("zone").alias("source"), "begun")
    waits = known.select("trip_type", "zone", F.when(F.col("begun") > 0, F.col("zone")).otherwise(_ANYWHERE).alias("waits"))
    moves = routes.join(begun, ["trip_type", "source"]).select("trip_type", "source", "zone", (F.col("trips") / F.col("begun")).alias("chance")).unionByName(
        known.where("end_share > 0").select("trip_type", F.lit(_ANYWHERE).alias("source"), "zone", F.col("end_share").alias("chance"))).join(
        waits, ["trip_type", "zone"]).checkpoint()

    none = F.lit(0.0)
    fresh = moves.where(F.col("source") == _ANYWHERE).groupBy("trip_type", F.col("waits").alias("source")).agg(
        ((1 - STAY) * F.sum("chance")).alias("share")).checkpoint()
    small = known.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT

    def sent(shares: DataFrame) -> DataFrame:
        return (F.broadcast(shares) if small else shares).join(moves, ["trip_type", "source"])

    shares = fresh.select("trip_type", "source", (F.col("share") / (1 - STAY)).alias("share"))
    for _ in range(0, MOST_TRIPS, TRIPS_PER_PASS):
        before = shares
        for _ in range(TRIPS_PER_PASS):
            shares = sent(shares).select("trip_type", F.col("waits").alias("source"), (STAY * F.col("share") * F.col("chance")).alias("share")).unionByName(
                fresh).groupBy("trip_type", "source").agg(F.sum("share").alias("share"))
        shares = shares.checkpoint()
        change = F.abs(F.col("share") - F.col("before")) / F.col("least")
        largest = shares.join(before.withColumnRenamed("share", "before"), ["trip_type", "source"]).join(
            fresh.withColumnRenamed("share", "least"), ["trip_type", "source"]).agg(F.max(change)).first()[0]
        if largest is None or largest <= LARGEST_ERROR:
            break

    arrived = sent(shares).groupBy("trip_type", "zone").agg(F.sum(F.col("share") * F.col("chance")).alias("arrived"))
    names = zones.where("LocationID IS NOT NULL").groupBy(F.col("LocationID").cast("long").alias("zone")).agg(
        F.min(F.struct("Borough", "Zone")).alias("name"))
    return known.join(arrived, ["trip_type", "zone"], "left").join(names, "zone", "left").select(
        "trip_type", F.col("zone").cast("int").alias("LocationID"), "name.Borough", "name.Zone", "start_share",
        ((1 - STAY) * F.col("end_share") + STAY * F.coalesce("arrived", none)).alias("cab_share"))
