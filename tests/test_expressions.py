"""Scalar vectors of the shared expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.functions import expressions as X


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize(
    "value, half_even, half_away",
    [(0.125, 0.12, 0.13), (-0.125, -0.12, -0.13), (0.285, 0.28, 0.28), (1.005, 1.0, 1.0), (None, None, None)],
)
def test_rounding_judges_ties_on_the_scaled_double(spark, value, half_even, half_away):
    df = spark.createDataFrame([(value,)], "x double")
    row = df.select(X.round_half_even("x").alias("e"), X.round_half_away("x").alias("a")).first()
    assert (row["e"], row["a"]) == (half_even, half_away)


def test_round_half_away_keeps_infinity(spark):
    row = spark.createDataFrame([(float("inf"),)], "x double").select(X.round_half_away("x")).first()
    assert row[0] == float("inf")


@pytest.mark.parametrize(
    "parts, key",
    [
        (("ORD-001",), "828388f273e914a85cbddd04551984ca"),
        (("ORD-001", "1"), "03b282f7670b13412039893d952d601f"),
        (("CABA", "Palermo", "1425"), "cd29a0e3b9dca1352692879678a4715e"),
        (("a", None, "b"), "d0726241020676b14aa6298ce6a18b21"),
        ((None,), "d41d8cd98f00b204e9800998ecf8427e"),
    ],
)
def test_surrogate_key_vectors(spark, parts, key):
    schema = ", ".join(f"p{i} string" for i in range(len(parts)))
    df = spark.createDataFrame([parts], schema)
    assert df.select(X.surrogate_key(*df.columns)).first()[0] == key


def test_surrogate_key_of_a_date(spark):
    df = spark.createDataFrame([(dt.date(2025, 11, 15),)], "d date")
    assert df.select(X.surrogate_key("d")).first()[0] == "1ebe41f776505054878fe407068fd6a1"


def test_calendar_conventions(spark):
    rows = [(dt.date(2025, 11, 16),), (dt.date(2024, 12, 30),), (dt.date(2027, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "d date").select(*X.calendar_columns("d"))
    got = {r["order_date"]: r for r in df.collect()}
    sunday = got[dt.date(2025, 11, 16)]
    assert (sunday["weekday_num"], sunday["weekday_name"], sunday["day_type"]) == (0, "Domingo", "Fin de semana")
    assert (got[dt.date(2024, 12, 30)]["iso_week"], got[dt.date(2024, 12, 30)]["year"]) == (1, 2024)
    assert got[dt.date(2027, 1, 1)]["iso_week"] == 53
    assert got[dt.date(2027, 1, 1)]["month_name"] == "Enero"
    null = got[None]
    assert null["weekday_name"] is None and null["month_name"] is None and null["weekday_num"] is None
    assert null["day_type"] == "Dia habil"


def test_province_region_is_exact(spark):
    provinces = ["Buenos Aires", "CABA", "Cordoba", "Córdoba", "cordoba", " Santa Fe", "Mendoza", "Salta", "Neuquen",
                 None]
    got = _one(spark, X.province_region("p"), "p string", [(p,) for p in provinces])
    assert got == ["Centro", "Centro", "Centro", "Otro", "Otro", "Otro", "Cuyo", "Norte", "Patagonia", "Otro"]


def test_parse_order_timestamp_forms(spark):
    texts = ["2025-09-25T04:46:18-03:00", "2025-09-25 04:46:18", "2025-09-25T04:46:18.123456",
             "2025-09-25T04:46:18Z", None]
    got = _one(spark, X.parse_order_timestamp("t"), "t string", [(t,) for t in texts])
    assert got[0] == got[1] == got[3] == dt.datetime(2025, 9, 25, 4, 46, 18)
    assert got[2] == dt.datetime(2025, 9, 25, 4, 46, 18, 123456)
    assert got[4] is None


def test_parse_order_timestamp_rejects_other_text(spark):
    df = spark.createDataFrame([("25/09/2025 04:46",)], "t string")
    with pytest.raises(Exception):
        df.select(X.parse_order_timestamp("t")).collect()


def test_parse_order_date_rejects_invalid_dates(spark):
    ok = _one(spark, X.parse_order_date("t"), "t string", [("2025-11-15",), (None,)])
    assert ok == [dt.date(2025, 11, 15), None]
    with pytest.raises(Exception):
        spark.createDataFrame([("2025-02-30",)], "t string").select(X.parse_order_date("t")).collect()


def test_money_means_and_sums_use_cents(spark):
    df = spark.createDataFrame([(0.125,), (0.125,), (None,)], "x double")
    row = df.agg(X.sum_of_cents("x").alias("s"), X.mean_of_cents("x").alias("m")).first()
    assert (row["s"], row["m"]) == (0.26, 0.13)
    empty = df.where(F.lit(False)).agg(X.mean_of_cents("x")).first()[0]
    assert empty is None
