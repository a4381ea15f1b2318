"""Revenue reports that need more than the stage keeps: refunds and the high-volume feed's amounts."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.functions.exact import hundredths, rounded_ratio
from taxilake.functions.keys import key_month, key_year
from taxilake.functions.time import duration_seconds
from taxilake.operators.trips import filter_located, filter_period, with_boroughs

# What a high-volume passenger pays on top of the base fare.
FARE_PARTS = ("tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips")
DAY_MICROS = 86_400_000_000


def high_volume_revenue(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean revenue, driver pay and wait per month, licence and borough pair of the high-volume feed.

    ``raw`` are the feed's own rows with ``object_key``; the trips that the
    monthly load keeps count. A missing part of the fare counts as nothing, and a
    trip without a base fare has no revenue. The wait runs from request to pickup,
    in minutes, and may be negative.
    """
    trips = raw.withColumns({"year": key_year(F.col("object_key")), "month": key_month(F.col("object_key"))})
    trips = with_boroughs(filter_located(filter_period(trips)), lookup)
    parts = [F.coalesce(hundredths(F.col(c)), F.lit(0)) for c in FARE_PARTS]
    valued = trips.select(
        "year", "month", "hvfhs_license_num", "PUBorough", "DOBorough",
        reduce(lambda a, b: a + b, parts, hundredths(F.col("base_passenger_fare"))).alias("revenue"),
        hundredths(F.col("driver_pay")).alias("pay"),
        duration_seconds(F.col("request_datetime"), F.col("pickup_datetime")).alias("wait"))
    return valued.groupBy("year", "month", "hvfhs_license_num", "PUBorough", "DOBorough").agg(
        F.count(F.lit(1)).alias("trips"),
        rounded_ratio(F.sum("revenue"), F.count("revenue") * 100).alias("avg_revenue_per_trip"),
        rounded_ratio(F.sum("pay"), F.count("pay") * 100).alias("avg_driver_pay"),
        rounded_ratio(F.sum("wait"), F.count("wait") * 60).alias("avg_wait_minutes"))


def match_refunds(trips: DataFrame) -> DataFrame:
    """Charges and refunds that agree in vendor, times, zones and amount, counted together.

    ``trips`` are raw yellow rows of any layout. Each row cancels at most one
    other, so ``pairs`` is the smaller of both counts. ``cents`` is the amount
    without its sign; rows without an amount, or with zero, are left out.
    """
    cents = hundredths(F.col("total_amount"))
    return trips.select(
        F.col("VendorID").cast("long").alias("VendorID"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"), F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("PULocationID").cast("long").alias("PULocationID"), F.col("DOLocationID").cast("long").alias("DOLocationID"),
        F.abs(cents).alias("cents"), (cents > 0).alias("is_charge"),
    ).where("cents > 0").groupBy("VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "cents").agg(
        F.count_if("is_charge").alias("charges"), F.count_if(~F.col("is_charge")).alias("refunds"),
    ).withColumn("pairs", F.least("charges", "refunds"))


def open_refunds(matched: DataFrame) -> DataFrame:
    """Refunds without a charge to cancel: one row per distinct refund, with how often it is open."""
    return matched.where("refunds > pairs").select(
        "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
        (-F.col("cents") / 100).alias("total_amount"), (F.col("refunds") - F.col("pairs")).alias("open_refunds"))


def net_of_refunds(matched: DataFrame) -> DataFrame:
    """Charges, refunds and what remains of both per pickup month and vendor."""
    month = F.substring(F.col("pickup_datetime").cast("string"), 1, 7)
    return matched.groupBy(month.alias("pickup_month"), "VendorID").agg(
        F.sum("charges").alias("charges"), F.sum("refunds").alias("refunds"), F.sum("pairs").alias("pairs"),
        F.sum(F.col("refunds") - F.col("pairs")).alias("open_refunds"),
        F.sum(F.col("charges") - F.col("pairs")).alias("net_trips"),
        (F.sum((F.col("charges") - F.col("pairs")) * F.col("cents")) / 100).alias("net_revenue"))


ROUTE_KEY = ("VendorID", "PULocationID", "DOLocationID")
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _with_latest_charges(rows: DataFrame, span: Column) -> DataFrame:
    """Give the refunds of each route and span the latest charge before them that is high enough.

    ``copies`` is 0 for a charge. Of the charges, only those remain that no later one
    of their span equals or exceeds: no later refund can want another.
    """
    names, group = rows.columns, [*ROUTE_KEY, "span"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            # The charges that remain of an unfinished group come before its next rows.
            batch = pa.concat_batches([last, batch]) if last else batch
            changes = [pc.not_equal(batch[c][1:], batch[c][:-1]).fill_null(True) for c in group]
            starts = [True, *reduce(pc.or_, changes).to_pylist()]
            done, found, charges, negated = [], [], [], []
            for i, (start, cents, copies) in enumerate(zip(starts, batch["cents"].to_numpy().tolist(), batch["copies"].to_numpy().tolist())):
                if start:
                    done += charges
                    found += [None] * len(charges)
                    charges, negated = [], []
                if copies:
                    fitting = bisect_right(negated, -cents)
                    done.append(i)
                    found.append(charges[fitting - 1] if fitting else None)
                else:
                    while negated and negated[-1] >= -cents:
                        negated.pop()
                        charges.pop()
                    negated.append(-cents)
                    charges.append(i)
            last = batch.take(pa.array(charges, pa.int64()))
            kept, found = batch.take(pa.array(done, pa.int64())), pa.array(found, pa.int64())
            # A charge found in a shorter span is the later one.
            new = {f"charge_{c}": pc.if_else(kept["charge_at"].is_valid(), kept[f"charge_{c}"], batch[c].take(found)) for c in ("at", "cents")}
            yield pa.RecordBatch.from_arrays([new.get(c, kept[c]) for c in names], names=names)
        if last:
            yield pa.RecordBatch.from_arrays([last[c] for c in names], names=names)

    # Equally late charges from high to low, after the refunds that they are too late for.
    placed = rows.withColumn("span", span).repartition(*group).sortWithinPartitions(*group, "at", F.desc("copies"), F.desc("cents"))
    return placed.mapInArrow(scan, rows.schema)


def trace_refunds(matched: DataFrame) -> DataFrame:
    """Each refund that cancels no charge, with the latest earlier charge that it may belong to.

    ``matched`` is that of :func:`match_refunds`. A charge fits if it has the refund's
    vendor and zones (null equals nothing), starts earlier and is at least as high, and
    cancels out with no other refund. Of equally late ones, the lowest is taken. One
    row per refund; ``charge_pickup`` and ``charge_amount`` are null where none fits.

    Each day of a route is read once in the order of time. Refunds that find no charge
    there look at what the route's earlier days leave: of each day, only the charges
    that none later on that day equals or exceeds. So the work grows with the number of
    trips, and a busy route is spread over its days.
    """
    rows = matched.where("charges <> refunds").select(
        *ROUTE_KEY, F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, pickup_datetime)").alias("at"), "cents",
        (F.col("refunds") - F.col("pairs")).alias("copies"), F.lit(None).cast("long").alias("charge_at"), F.lit(None).cast("long").alias("charge_cents"),
    ).where(" AND ".join(f"{c} IS NOT NULL" for c in (*ROUTE_KEY, "at")) + " OR copies > 0")
    traced = _with_latest_charges(_with_latest_charges(rows, F.expr(f"at div {DAY_MICROS}")), F.lit(0))
    return traced.where("copies > 0").select(
        *ROUTE_KEY, F.expr(f"timestampadd(MICROSECOND, at, {_EPOCH})").alias("refund_pickup"), (F.col("cents") / 100).alias("refund_amount"),
        F.expr(f"timestampadd(MICROSECOND, charge_at, {_EPOCH})").alias("charge_pickup"), (F.col("charge_cents") / 100).alias("charge_amount"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
