"""Helpers that the corpus operators share: stored tables, bounded samples, order ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.session import new_run_folder

# White space as the corpus jobs define it: space, tab, line feed, vertical
# tab, form feed and carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"

# monotonically_increasing_id keeps the partition number above these bits.
ROW_BITS = 33


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what led here, and values that depend on the order of rows stay fixed.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores added as keep it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    longest = "_" * (1 + max([len(c) - len(c.rstrip("_")) for c in taken], default=0))
    return [name + longest if name.lower() in taken else name for name in names]


def in_training_fold(key: Column) -> Column:
    """True for the two thirds of the rows that models may learn from.

    The rest, crc32 of the key as text modulo 3 equal to 1, is held out.
    """
    return F.crc32(key.cast("string").cast("binary")) % 3 != 1


def balanced_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, the same ones on each run.

    Rows are taken by a hash of their key, so the bound holds at any input
    size and no part of the table is preferred. Rows without a label or key
    are left out.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    chance = F.lit(0.0)
    for value, count in counts.items():
        chance = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / count))).otherwise(chance)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    return rows.where(draw < chance)
