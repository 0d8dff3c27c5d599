"""Lenient readers and business rules on small hand-built rows, odd values included."""

import datetime as dt

import pytest

from crmlake.functions import (
    canonical_label,
    cast_date,
    consolidate_category,
    default_if_null,
    display_name,
    in_service_flag,
    iso_prefix_date,
    iso_wall_timestamp,
    strict_date,
    to_bool,
    to_float,
    to_int,
)
from crmlake.plans import vocabulary as V


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr.alias("y")).collect()]


def test_to_int(spark):
    values = ["3", "3.0", "3.7", "-3.7", " 4 ", ".5", "+2", "1e3", "nan", "", "2147483648", "1,000", None, "\t7\n"]
    assert one_column(spark, values, to_int("x")) == [3, 3, 3, -3, 4, 0, 2, None, None, None, None, None, None, 7]


def test_to_float(spark):
    values = ["1234567.89", "1e3", "nan", "inf", "-Infinity", "1,000", "85%", "$12,500.00", "", " 2.5 ", "12D", None]
    got = one_column(spark, values, to_float("x"))
    assert got[0] == pytest.approx(1234567.875)
    assert got[1] == 1000.0
    assert got[2] != got[2]
    assert got[3] == float("inf") and got[4] == float("-inf")
    assert got[5:9] == [None, None, None, None]
    assert got[9] == 2.5
    assert got[10] is None and got[11] is None


def test_to_bool(spark):
    values = ["True", "yes", "1", " true ", "False", "n", "0", "1.0", "on", "", None, "Y"]
    assert one_column(spark, values, to_bool("x")) == [True, True, True, True, False, False, False, None, None, None, None, True]


def test_strict_and_iso_dates(spark):
    values = ["2024-03-05", "2024-3-5", "03/05/2024", "2025-02-30", "2024-03-05T10:00:00.000+0000", "TBD", "", None, "0000-01-01"]
    assert one_column(spark, values, strict_date("x")) == [dt.date(2024, 3, 5)] + [None] * 8
    iso = ["2024-03-05T23:30:15.987-0800", "2024-03-05", "2024-13-01T00:00:00", None]
    assert one_column(spark, iso, iso_prefix_date("x")) == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None]
    ts = one_column(spark, iso, iso_wall_timestamp("x"))
    assert ts[0].replace(tzinfo=None) == dt.datetime(2024, 3, 5, 23, 30, 15)
    assert ts[1:] == [None, None, None]


def test_cast_date(spark):
    values = ["2024-03-05T23:30:15.987-0800", "2024", "2024-3", " 2024-03-05 ", "junk", None, "12024-01-01", "+2024-03-05", "2024-02-30", "2024-3-5 9:00", "2024-03T10"]
    assert one_column(spark, values, cast_date("x")) == [
        dt.date(2024, 3, 5),
        dt.date(2024, 1, 1),
        dt.date(2024, 3, 1),
        dt.date(2024, 3, 5),
        None,
        None,
        None,
        None,
        None,
        dt.date(2024, 3, 5),
        dt.date(2024, 3, 1),
    ]


def test_display_name(spark):
    rows = [(" Ann ", " Lee "), ("Ann,", ",Lee"), (None, "Lee"), ("", "Lee"), ("Ann", ""), ("Ann", None), ("Zoë", "Ōta")]
    df = spark.createDataFrame(rows, "FirstName string, LastName string")
    got = [r[0] for r in df.select(display_name("FirstName", "LastName")).collect()]
    assert got == ["Lee, Ann", "Lee, Ann", "", "Lee, ", " Ann", "", "Ōta, Zoë"]


def test_specialty_rule(spark):
    values = ["Family Practice", "Women's Health", "Cardiology", "Radiology", "cardiology", None, " Family Practice", "Surgery, Thoracic"]
    got = one_column(spark, values, consolidate_category("x", V.SPECIALTY_ARMS, V.SPECIALTY_DEFAULT))
    assert got == ["Primary Care", "OB-GYN", "Cardiology", "Unknown", "Unknown", "Unknown", "Unknown", "Surgery, Thoracic  & Cardiovascular"]


def test_default_and_label(spark):
    assert one_column(spark, [None, "", " X "], default_if_null("x", "Live Service")) == ["Live Service", "", " X "]
    got = one_column(spark, ["North A", "South", None], canonical_label("x", {"North A": "North"}, "EHR - "))
    assert got == ["EHR - North", "EHR - South", None]


def test_in_service_flag(spark):
    rows = [
        ("Ramp Up", None, None),
        ("Steady State", None, None),
        (None, None, None),
        ("Churned", "Yes", "2024-01-01"),
        ("On Hold: Ramp Up", "Yes", None),
        ("On Hold: Ramp Up", "No", "2024-01-01"),
        ("On Hold: Ramp Up", "No", None),
        ("On Hold: Steady State", None, "2024-01-01"),
        ("On Hold: Steady State", "Quality / Service", "2024-01-01"),
        ("steady state", None, None),
        ("On Hold: Ramp Up", "yes", None),
    ]
    df = spark.createDataFrame(rows, "s string, f string, e string")
    flag = in_service_flag("s", "f", "e", V.ACTIVE_STATUSES, V.ON_HOLD_STATUSES, V.FEE_CHARGED, V.FEE_EXCLUDED)
    assert [r[0] for r in df.select(flag).collect()] == [1, 1, 0, 0, 1, 1, 0, 0, 0, 0, 0]
    assert dict(df.select(flag.alias("y")).dtypes)["y"] == "int"


def test_readers_stay_native(spark):
    df = spark.createDataFrame([("3.0", "true")], "a string, b string")
    plan = df.select(to_int("a"), to_bool("b"), to_float("a"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
