"""Expected fares, learned from earlier months."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.schemas import PARTITION_KEYS
from taxilake.session import shared_folder

# Distances and durations beyond these are recording errors and count as this much.
MOST_MILES = 100
MOST_MINUTES = 180
# Fares from this amount on are recording errors, too, and are not learned from.
MOST_FARE = 10_000
PASSES = 10
# Misses below this many dollars weigh alike.
NEAR = 0.25

# A fare per trip, per mile and per minute.
Rates = tuple[float, float, float]


def _within(name: str, most: float) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.col(name)))


def _fare(rates: dict[str, Rates], miles: Column, minutes: Column) -> Column:
    """The fare by each feed's rates; null for other feeds."""
    fares = F.lit(None).cast("double")
    for feed, (trip, mile, minute) in rates.items():
        fares = F.when(F.col("trip_type") == feed, trip + mile * miles + minute * minutes).otherwise(fares)
    return fares


def learn_rates(cells: DataFrame) -> dict[str, Rates]:
    """The rates of each feed that miss its fares by the least sum of amounts.

    ``cells`` has ``trips`` alike trips a row, with their mean ``miles``, ``minutes``
    and ``fare``. Each pass weighs cells by one over their last miss, so misbilled
    trips lose their pull. A pass brings nine sums per feed to the driver.
    """
    rates = {r.trip_type: (0.0, 0.0, 0.0) for r in cells.select("trip_type").distinct().collect()}
    terms = [F.lit(1.0), F.col("miles"), F.col("minutes")]
    for _ in range(PASSES if rates else 0):
        miss = F.abs(F.col("fare") - _fare(rates, F.col("miles"), F.col("minutes")))
        weight = F.col("trips") / F.greatest(miss, F.lit(NEAR))
        sums = cells.groupBy("trip_type").agg(
            F.array(*[F.sum(weight * a * b) for a in terms for b in terms]).alias("squares"),
            F.array(*[F.sum(weight * a * F.col("fare")) for a in terms]).alias("fares")).collect()
        rates = {r.trip_type: tuple(np.linalg.lstsq(np.reshape(r.squares, (3, 3)), np.array(r.fares), rcond=None)[0].tolist()) for r in sums}
    return {feed: tuple(round(rate, 4) for rate in own) for feed, own in rates.items()}


def expected_fares(enriched: DataFrame) -> DataFrame:
    """Each trip of a feed's newest month with the fare that earlier months let expect.

    The expected fare is so much a trip, a mile and a minute, by rates learned per
    feed from all earlier months. Refunds get one too, trips without a distance
    are left out, and so are feeds whose earlier months hold no fare to learn from.

    Earlier trips are first summed up by quarter mile, minute and dollar, so the
    passes of the learning read a small table.
    """
    shared_folder(enriched.sparkSession)
    usable = F.expr(f"fare_amount > 0 AND fare_amount < {MOST_FARE} AND trip_distance IS NOT NULL")
    measures = {"miles": _within("trip_distance", MOST_MILES), "minutes": _within("trip_duration", MOST_MINUTES), "fare": F.col("fare_amount")}
    known = enriched.select(*PARTITION_KEYS, *[F.when(usable, value).alias(name) for name, value in measures.items()])
    cells = known.groupBy(*PARTITION_KEYS, F.floor(F.col("miles") * 4), F.floor("minutes"), F.floor("fare")).agg(
        F.count(F.lit(1)).alias("trips"), *[F.avg(name).alias(name) for name in measures]).select(*PARTITION_KEYS, "trips", *measures).checkpoint()
    newest = cells.groupBy("trip_type").agg(F.max(F.struct("year", "month")).alias("at")).select("trip_type", "at.*").collect()
    in_newest = reduce(Column.__or__, [
        (F.col("trip_type") == r.trip_type) & (F.col("year") == r.year) & (F.col("month") == r.month) for r in newest], F.lit(False))
    rates = learn_rates(cells.where(~in_newest & F.col("fare").isNotNull()))
    expected = F.round(_fare(rates, measures["miles"], measures["minutes"]), 2)
    return enriched.where(in_newest & F.col("trip_distance").isNotNull() & F.col("trip_type").isin(list(rates))).select(
        "trip_type", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance", "trip_duration", "fare_amount",
        expected.alias("expected_fare"))
