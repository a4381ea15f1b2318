"""The stage table: Parquet partitioned by ``trip_type``, ``year`` and ``month``.

Layout: ``<root>/trip_type=<feed>/year=YYYY/month=MM/part-*.parquet``. A load
replaces whole feed-month partitions and leaves every other partition's files
untouched, so reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from taxilake.schemas import PARTITION_KEYS, STAGE_COLUMNS, STAGE_SCHEMA, STAGE_VALUE_SCHEMA

FeedMonth = tuple[str, str, str]


def partition_path(root: str, trip_type: str, year: str, month: str) -> str:
    """Folder of one stage partition."""
    return f"{root.rstrip('/')}/trip_type={trip_type}/year={year}/month={month}"


def read_stage(spark: SparkSession, root: str) -> DataFrame:
    """Every feed and month of the stage table, partition values as text ('01', never 1)."""
    return spark.read.schema(STAGE_SCHEMA).parquet(root).select(*STAGE_COLUMNS)


def replace_partitions(spark: SparkSession, rows: DataFrame, root: str,
                       months: Iterable[FeedMonth]) -> list[FeedMonth]:
    """Replace the stage partitions of ``months`` with ``rows``, each as a whole.

    Partitions with new rows are rewritten by one dynamic-overwrite write
    (rows are first hash-partitioned by feed-month, so each partition gets
    one file per writing task rather than one per task of the whole job).
    A listed month without rows is overwritten with an empty file, so it no
    longer shows old rows. Partitions not listed keep their files. Returns
    the months that received rows.
    """
    months = sorted(set(months))
    seen = Observation("stage_months")
    present = F.collect_set(F.struct(*PARTITION_KEYS)).alias("months")
    (
        rows.select(*STAGE_COLUMNS)
        .repartition(*PARTITION_KEYS)
        .observe(seen, present)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_KEYS)
        .parquet(root)
    )
    written = {tuple(m) for m in observed(seen, rows, present)["months"]}
    empty = spark.createDataFrame([], STAGE_VALUE_SCHEMA)
    for month in months:
        if month not in written:
            empty.coalesce(1).write.mode("overwrite").parquet(partition_path(root, *month))
    return sorted(written)


def observed(observation: Observation, rows: DataFrame, *metrics: Column) -> dict:
    """The ``metrics`` that an observation took of ``rows``.

    Where a plan turns out to yield nothing, Spark drops it together with its
    observation; the metrics are then computed from ``rows`` directly.
    """
    try:
        return dict(observation.get)
    except Py4JJavaError as error:
        if "AssertionError" not in error.java_exception.toString():
            raise
        return rows.agg(*metrics).first().asDict()


def write_stage(rows: DataFrame, root: str) -> None:
    """Write stage rows into their partitions, replacing only the partitions present in ``rows``."""
    (
        rows.select(*STAGE_COLUMNS)
        .repartition(*PARTITION_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_KEYS)
        .parquet(root)
    )


def register_stage(spark: SparkSession, table: str, root: str) -> None:
    """Make the stage table and all its partitions visible to SQL as ``table``.

    The table is created once over ``root`` with string partition keys; each
    call then adds partitions written since. Errors are raised, not swallowed.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STAGE_SCHEMA.fields)
    if spark.catalog.tableExists(table):
        location = table_location(spark, table)
        if _qualified(spark, location) != _qualified(spark, root):
            raise ValueError(f"table {table} already points at {location}, not {root}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTITION_KEYS)}) LOCATION '{root}'"
    )
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that different spellings of one place are equal."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(place).toString().rstrip("/")


def table_location(spark: SparkSession, table: str) -> str:
    """The storage location the catalog records for ``table``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else ""


def listed_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The catalog's partitions of ``table`` as ``trip_type``, ``year``, ``month`` text columns."""
    spec = spark.sql(f"SHOW PARTITIONS {table}")
    pairs = F.split(F.col("partition"), "/")
    return spec.select(*[
        F.regexp_extract(F.element_at(pairs, i + 1), r"^[^=]+=(.*)$", 1).alias(k)
        for i, k in enumerate(PARTITION_KEYS)
    ])


def partition_row_counts(spark: SparkSession, table: str) -> DataFrame:
    """Partitions the catalog lists that hold rows, with their row counts."""
    counts = spark.table(table).groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    return listed_partitions(spark, table).join(counts, list(PARTITION_KEYS))
