"""The zone lookup: zone id to borough.

The published lookup is a CSV file with a header, so every field is text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.schemas import ZONE_TEXT_SCHEMA


def read_zone_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup as text columns, from CSV (with a header) or Parquet.

    The CSV follows RFC 4180: quoted fields may hold commas and doubled
    quotes; spaces and non-ASCII letters are kept as they are; an empty field
    is null, while the text ``N/A`` is a value.
    """
    if path.lower().endswith(".csv"):
        return (spark.read.schema(ZONE_TEXT_SCHEMA).option("header", True)
                .option("escape", '"').option("encoding", "UTF-8").csv(path))
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast("string").alias(f.name) for f in ZONE_TEXT_SCHEMA.fields]
    )


def typed_zones(zones_text: DataFrame) -> DataFrame:
    """The lookup with ``LocationID`` as an integer.

    The id text is trimmed and read with ``try_cast``: a malformed id becomes
    null instead of failing the job. Other fields are copied unchanged
    (``N/A`` stays a value).
    """
    return zones_text.select(
        F.expr("try_cast(trim(LocationID) AS INT)").alias("LocationID"),
        "Borough",
        "Zone",
        "service_zone",
    )


def borough_lookup(zones: DataFrame) -> DataFrame:
    """One borough per integer zone id, for the trip joins.

    Ids that do not parse are dropped. Should two rows parse to the same id,
    the smallest borough text is kept, so each trip matches at most one row.
    """
    return (
        zones.where(F.col("LocationID").isNotNull())
        .groupBy("LocationID")
        .agg(F.min("Borough").alias("Borough"))
    )
