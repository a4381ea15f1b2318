"""Validation outputs: per feed-month result CSV files and the append-only validation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taxilake.schemas import LOG_SCHEMA, PARTITION_KEYS, RESULT_COLUMNS

RESULT_TEXT_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in RESULT_COLUMNS]
    + [StructField(k, StringType(), True) for k in PARTITION_KEYS]
)


def write_validation_csv(results: DataFrame, root: str) -> None:
    """Write each feed-month's results as one CSV file with a header.

    Files land in ``<root>/trip_type=<feed>/year=YYYY/month=MM/``, so one
    feed's results never overwrite another's, and a rerun replaces only the
    feed-months it carries. Rows are hash-partitioned by feed-month first, so
    each feed-month is written by exactly one task, as exactly one file.
    Doubles are written in a form that reads back to the same value.
    """
    (
        results.select(*PARTITION_KEYS, *RESULT_COLUMNS)
        .repartition(*PARTITION_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy(*PARTITION_KEYS)
        .csv(root)
    )


def read_validation_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read result files back as text, with the feed-month from their folders."""
    return (
        spark.read.schema(RESULT_TEXT_SCHEMA).option("header", True).csv(root)
        .select(*PARTITION_KEYS, *RESULT_COLUMNS)
    )


def log_entries(results: DataFrame, run_id: str, run_time: str) -> DataFrame:
    """One validation log entry per result row of a run.

    ``ValidationID`` is a SHA-256 of the run id, feed-month, check and
    constraint, so a retried run writes the same ids and duplicates can be
    collapsed later. ``Timestamp`` is the run time text
    (``YYYY-MM-DDTHH:MM:SSZ``); a null message is stored as ''.
    """
    ident = F.sha2(F.concat_ws("\u001f", F.lit(run_id), *[F.col(k) for k in PARTITION_KEYS],
                               F.col("check"), F.col("constraint")), 256)
    return results.select(
        ident.alias("ValidationID"),
        F.lit(run_time).alias("Timestamp"),
        *PARTITION_KEYS,
        F.col("check").alias("Check"),
        F.col("constraint").alias("Constraint"),
        F.col("constraint_status").alias("Status"),
        F.coalesce(F.col("constraint_message"), F.lit("")).alias("Message"),
    )


def append_validation_log(results: DataFrame, path: str, run_id: str, run_time: str) -> None:
    """Append a run's log entries to the Parquet log table; earlier entries are kept."""
    log_entries(results, run_id, run_time).write.mode("append").parquet(path)


def read_validation_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole validation log."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def dedup_validation_log(log: DataFrame) -> DataFrame:
    """One entry per ``ValidationID``; entries with equal ids are identical retries."""
    return log.dropDuplicates(["ValidationID"])


def compact_validation_log(spark: SparkSession, path: str, target: str) -> None:
    """Write the de-duplicated log at ``path`` to ``target`` (a new table version)."""
    dedup_validation_log(read_validation_log(spark, path)).write.mode("overwrite").parquet(target)
