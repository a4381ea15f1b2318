"""Source behaviour: schema checks, key parsing failures, lookup typing."""

import pytest
from pyspark.sql import functions as F

from taxilake.operators.diagnostics import raw_file_partitions
from taxilake.schemas import FHV, YELLOW
from taxilake.sources.feeds import conform, read_feed
from taxilake.sources.zones import typed_zones


def test_missing_required_column_fails_the_read(spark, sf001, tmp_path):
    path = str(tmp_path / "yellow.parquet")
    spark.read.parquet(f"{sf001}/yellow_trips.parquet").drop("tpep_dropoff_datetime").write.parquet(path)
    with pytest.raises(ValueError, match="tpep_dropoff_datetime"):
        read_feed(spark, path, YELLOW)


def test_ids_match_case_insensitively_and_widen(spark, sf001, tmp_path):
    path = str(tmp_path / "fhv.parquet")
    fhv = spark.read.parquet(f"{sf001}/fhv_trips.parquet")
    fhv.withColumn("PUlocationID", F.col("PUlocationID").cast("long")) \
        .withColumnRenamed("PUlocationID", "pulocationid").write.parquet(path)
    out = conform(read_feed(spark, path, FHV), FHV)
    assert dict(out.dtypes)["PULocationID"] == "int"
    assert out.count() == fhv.count()
    assert out.where("VendorID = 0").count() == fhv.count()


def test_key_without_file_month_fails_naming_it(spark):
    # Object keys made up for the test.
    keys = spark.createDataFrame(
        [("raw/yellow-trip-data/year=2024/month=01/a.parquet",), ("raw/yellow-trip-data/b.parquet",)],
        "object_key string")
    with pytest.raises(Exception, match="raw/yellow-trip-data/b.parquet"):
        raw_file_partitions(keys).collect()


def test_zone_ids_are_trimmed_and_never_fail(spark):
    # Zone rows made up for the test, with a padded id and a malformed one.
    zones = spark.createDataFrame(
        [(" 7 ", "Queens", "A", "Boro Zone"), ("x1", "Bronx", "B", None), ("264", "Unknown", "NV", None)],
        "LocationID string, Borough string, Zone string, service_zone string")
    assert [r.LocationID for r in typed_zones(zones).collect()] == [7, None, 264]


def test_zone_csv_reads_like_the_parquet_copy(spark, sf001, tmp_path):
    from taxilake.sources.zones import read_zone_text
    zones = spark.read.parquet(f"{sf001}/taxi_zones.parquet").toPandas()
    # A zone name made up for the test, with a comma, quotes, an accent and a trailing space.
    zones.loc[0, "Zone"] = 'Pier "A", Café '
    path = str(tmp_path / "taxi_zone_lookup.csv")
    zones.to_csv(path, index=False)
    got = sorted(tuple(r) for r in read_zone_text(spark, path).fillna("<null>").collect())
    want = sorted(tuple("<null>" if v is None else v for v in row)
                  for row in zones.astype(object).where(zones.notna(), None).itertuples(index=False))
    assert got == want
