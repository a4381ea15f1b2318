"""Small hand-made inputs shared by the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from taxilake.schemas import CONFORMED_SCHEMA, ZONE_TEXT_SCHEMA


def ts(text: str | None):
    return None if text is None else datetime.fromisoformat(text)


# Edge-case yellow trips of file month 2024-01, made up for the tests: NULL vendor, month-end and
# year-end crossings, a negative duration, missing zones and times, and a
# repeated trip whose zone is not in the lookup.
EDGE_TRIPS = [
    (1, "2024-01-05 10:00:00", "2024-01-05 10:10:00", 1, 2, 1, 1.00, 10.00, 0.50, 2.00, 12.50),
    (None, "2024-01-05 11:00:00", "2024-01-05 11:20:30", 1, 2, None, 1.01, 20.00, 0.00, 0.00, 20.00),
    (2, "2024-01-31 23:55:00", "2024-02-01 00:05:00", 1, 2, 1, 2.00, 9.00, 0.00, 0.00, 9.00),
    (2, "2023-12-31 23:55:00", "2024-01-01 00:05:00", 1, 2, 1, 2.00, 9.00, 0.00, 0.00, 9.00),
    (2, "2024-02-01 00:01:00", "2024-01-31 23:59:00", 2, 1, 2, 0.50, -5.00, 0.00, 0.00, -5.00),
    (1, "2024-01-06 09:00:00", "2024-01-06 09:05:00", None, 1, 1, 1.00, 6.00, 0.00, 0.00, 6.00),
    (1, "2024-01-07 08:00:00", "2024-01-07 08:30:00", 9, 3, 3, 4.00, 25.00, 1.00, 4.00, 30.00),
    (1, "2024-01-07 08:00:00", "2024-01-07 08:30:00", 9, 3, 3, 4.00, 25.00, 1.00, 4.00, 30.00),
    (1, None, "2024-01-08 12:00:00", 1, 2, 1, 1.00, 6.00, 0.00, 0.00, 6.00),
]


def edge_trips(spark: SparkSession) -> DataFrame:
    rows = [
        ("yellow-trip-data", "2024", "01", ts(p), ts(d), v, pu, do, pc, dist, fare, extra, tip, total)
        for v, p, d, pu, do, pc, dist, fare, extra, tip, total in EDGE_TRIPS
    ]
    return spark.createDataFrame(rows, CONFORMED_SCHEMA)


def edge_zones(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("1", "Manhattan", "Zone A", "Yellow Zone"), ("2", "Queens", "Zone B", "Boro Zone"),
         ("3", "N/A", "Zone C", None)],
        ZONE_TEXT_SCHEMA,
    )
