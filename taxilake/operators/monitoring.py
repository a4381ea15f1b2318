"""Month-to-month monitoring of the lake: changed content, missing files and missing months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.keys import key_file_name, key_month, key_segment, key_year
from taxilake.schemas import PARTITION_KEYS, TRIP_MEASURES
from taxilake.session import shared_folder

# Columns whose values of one month are the allowed ones of the next.
CODE_COLUMNS = ("VendorID", "PULocationID", "DOLocationID")
AMOUNT_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "extra", "tip_amount", "total_amount")
_CHECKED = ("pickup_datetime", "dropoff_datetime", *(name for name, _ in TRIP_MEASURES))


def _month_index(year: str = "year", month: str = "month") -> Column:
    """Months since year 0, null unless the month is one of the calendar's."""
    number = F.col(month).cast("int")
    return F.when(number.between(1, 12), F.col(year).cast("int") * 12 + number - 1)


def checks_from_previous_month(conformed: DataFrame) -> DataFrame:
    """Constraints that held for a feed's previous calendar month, tested on each month.

    A column without nulls must stay complete, amounts without negatives must
    stay so, and vendor and zone ids must be among those of the month before. One
    row per derived constraint; months without a preceding one have none. The
    trips are read once, into counts per month, vendor and zone pair.
    """
    shared_folder(conformed.sparkSession)
    others = [c for c in _CHECKED if c not in CODE_COLUMNS]
    partials = conformed.withColumn("_at", _month_index()).where("_at is not null").groupBy(
        *PARTITION_KEYS, "_at", *CODE_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"full_{c}") for c in others],
        *[F.count_if(F.col(c) < 0).alias(f"below_{c}") for c in AMOUNT_COLUMNS]).checkpoint()
    months = partials.groupBy(*PARTITION_KEYS, "_at").agg(
        F.sum("rows").alias("rows"),
        *[F.sum(f"full_{c}").alias(f"full_{c}") for c in others],
        *[F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("rows"))), F.lit(0)).alias(f"full_{c}") for c in CODE_COLUMNS],
        *[F.sum(f"below_{c}").alias(f"below_{c}") for c in AMOUNT_COLUMNS])
    stats = [F.struct(
        F.lit(c).alias("column_name"), F.col(f"full_{c}").alias("full"),
        (F.col(f"below_{c}") if c in AMOUNT_COLUMNS else F.lit(None).cast("long")).alias("below")) for c in _CHECKED]
    # One row per feed-month and column, next to the same column a month earlier.
    columns = months.select(*PARTITION_KEYS, "_at", "rows", F.inline(F.array(*stats)))
    order = Window.partitionBy("trip_type", "column_name").orderBy("_at")
    earlier = F.lag(F.struct("_at", "rows", "full", "below")).over(order)
    columns = columns.withColumn("earlier", earlier).where(F.col("earlier._at") == F.col("_at") - 1)

    codes = partials.select(*PARTITION_KEYS, "_at", "rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CODE_COLUMNS]))).where("value is not null")
    codes = codes.groupBy(*PARTITION_KEYS, "_at", "column_name", "value").agg(F.sum("rows").alias("rows"))
    before = F.lag("_at").over(Window.partitionBy("trip_type", "column_name", "value").orderBy("_at"))
    known = codes.withColumn("before", before).where(F.col("before") == F.col("_at") - 1).groupBy(
        *PARTITION_KEYS, "column_name").agg(F.sum("rows").alias("known"))

    is_code = F.col("column_name").isin(*CODE_COLUMNS)

    def tested(constraint: str, met: Column, derived: Column) -> Column:
        return F.struct(F.lit(constraint).alias("constraint"), met.alias("met"), derived.alias("derived"))

    met = F.array(
        tested("Completeness", F.col("full"), F.col("earlier.full") == F.col("earlier.rows")),
        tested("NonNegative", F.col("rows") - F.col("below"), (F.col("earlier.full") > 0) & (F.col("earlier.below") == 0)),
        tested("ContainedIn", F.col("rows") - F.col("full") + F.coalesce("known", F.lit(0)), is_code & (F.col("earlier.full") > 0)))
    metric = F.col("met") / F.col("rows")
    return columns.join(known, [*PARTITION_KEYS, "column_name"], "left").select(
        *PARTITION_KEYS, "column_name", "rows", F.inline(met)).where("derived").select(
        *PARTITION_KEYS, "column_name", "constraint", metric.alias("metric"),
        F.when(F.col("met") == F.col("rows"), "Success").otherwise("Failure").alias("constraint_status"))


def reconcile_lake(announced: DataFrame, arrived: DataFrame, stage: DataFrame) -> DataFrame:
    """Announced files, arrived files and stage rows per feed and calendar month.

    ``announced`` has one decoded ``object_key`` per notice, ``arrived`` one per
    raw row, ``stage`` the stage rows. Months between a feed's first and last
    that nothing names are listed with zeros. Keys that name no calendar month,
    and notices of folders, are ignored.
    """
    shared_folder(stage.sparkSession)
    told = announced.where(key_file_name(F.col("object_key")) != "").select(
        "object_key", F.lit(1).alias("told"), F.lit(0).alias("came"), F.lit(0).cast("long").alias("rows"))
    came = arrived.groupBy("object_key").agg(F.count(F.lit(1)).alias("rows")).select(
        "object_key", F.lit(0).alias("told"), F.lit(1).alias("came"), "rows")
    files = told.unionByName(came).groupBy("object_key").agg(
        F.max("told").alias("told"), F.max("came").alias("came"), F.sum("rows").alias("rows"))
    key = F.col("object_key")
    named = files.select(key_segment(key, 2).alias("trip_type"), key_year(key).alias("year"), key_month(key).alias("month"),
                         "told", "came", "rows")
    names = ("announced_files", "arrived_files", "missing_files", "unannounced_files", "raw_rows", "stage_rows")

    def counted(df: DataFrame, *values: Column) -> DataFrame:
        return df.select("trip_type", _month_index().alias("_at"), *[v.cast("long").alias(n) for v, n in zip(values, names)])

    told, came, none = F.col("told"), F.col("came"), F.lit(0)
    rows = counted(named, told, came, told * (1 - came), came * (1 - told), F.col("rows"), none).unionByName(
        counted(stage, none, none, none, none, none, F.lit(1))).where("trip_type is not null and _at is not null")
    sums = [F.sum(n).alias(n) for n in names]
    months = rows.groupBy("trip_type", "_at").agg(*sums).checkpoint()
    empty = months.groupBy("trip_type").agg(F.sequence(F.min("_at"), F.max("_at")).alias("all")).select(
        "trip_type", F.explode("all").alias("_at"), *[none.cast("long").alias(n) for n in names])
    return months.unionByName(empty).groupBy("trip_type", "_at").agg(*sums).select(
        "trip_type",
        F.lpad(F.floor(F.col("_at") / 12).cast("string"), 4, "0").alias("year"),
        F.lpad((F.col("_at") % 12 + 1).cast("string"), 2, "0").alias("month"), *names)
