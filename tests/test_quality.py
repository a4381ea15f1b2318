"""Constraint semantics on a small made-up table of parking meters and on edge cases."""

from pyspark.sql import functions as F

from taxilake.operators import quality as q


def _meters(spark):
    return spark.createDataFrame(
        [(7, "north", 2.5), (8, "north", None), (9, "pier", -1.0), (9, "pier", 4.0)],
        "meter int, area string, paid double")


AREAS = q.Check("areas", q.WARNING, (q.contained_in("area", ["north", "pier"]), q.completeness("area")))
METERS = q.Check("meters", q.ERROR, (
    q.completeness("paid"), q.uniqueness(["meter"]), q.non_negative("paid"),
    q.has_min("meter", lambda m: m >= 7, "at least 7"), q.size(lambda m: m > 4, "over 4", "Rows")))


def test_checks_report_each_constraint(spark):
    rows = q.verify(_meters(spark), [AREAS, METERS]).collect()
    assert [(r.constraint, r.metric, r.constraint_status) for r in rows] == [
        ("ContainedIn(area)", 1.0, "Success"),
        ("Completeness(area)", 1.0, "Success"),
        ("Completeness(paid)", 0.75, "Failure"),
        ("Uniqueness(meter)", 0.5, "Failure"),
        ("NonNegative(paid)", 0.75, "Failure"),
        ("Minimum(meter)", 7.0, "Success"),
        ("Rows", 4.0, "Failure"),
    ]
    assert {(r.check, r.check_status) for r in rows} == {("areas", "Success"), ("meters", "Error")}
    assert all((r.constraint_message is None) == (r.constraint_status == "Success") for r in rows)
    worst = q.verification_status(q.verify(_meters(spark), [AREAS, METERS]).withColumn("k", F.lit(1)), ["k"])
    assert worst.first().status == "Error"


def test_empty_table_fails_every_constraint(spark):
    rows = q.verify(_meters(spark).limit(0), [AREAS, METERS]).collect()
    assert len(rows) == 7 and {r.constraint_status for r in rows} == {"Failure"}
    assert [r.metric for r in rows] == [None] * 6 + [0.0]


def test_uniqueness_counts_rows_seen_once(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), (None, None)], "x string, y int")
    row = q.constraint_rows(df, [q.uniqueness(["x"]), q.uniqueness(["x", "y"])]).collect()
    assert [r.metric for r in row] == [1 / 3, 1 / 3]


def test_nulls_pass_containment_and_non_negative(spark):
    df = spark.createDataFrame([(None, None), ("Unknown", -1.0), ("Queens", 2.0), ("N/A", None)],
                               "b string, v double")
    rows = q.constraint_rows(df, [q.contained_in("b", q.NYC_BOROUGHS), q.non_negative("v")]).collect()
    assert [r.metric for r in rows] == [0.5, 0.75]


def test_empty_group_metrics_are_null_failures(spark):
    df = spark.createDataFrame([("m1", 1)], "g string, v int")
    groups = spark.createDataFrame([("m1",), ("m2",)], "g string")
    rows = q.constraint_rows(df, [q.completeness("v"), q.uniqueness(["v"])], by=["g"],
                             groups=groups).where("g = 'm2'").collect()
    assert [(r.metric, r.constraint_status) for r in rows] == [(None, "Failure"), (None, "Failure")]
