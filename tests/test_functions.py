"""Scalar expressions: day-first parsing, rounding, fixed formatting and natural order."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from caseflow.functions import format_fixed, natural_key, natural_sorted, parse_day_first, round_half_even


def test_parsing_a_time_takes_one_regular_expression(spark):
    parsed = str(parse_day_first(F.col("s")))
    assert parsed.upper().count("RLIKE") == 1 and "split" not in parsed and "regexp" not in parsed


def test_parse_day_first(spark):
    cases = [
        ("1/3/2016 9:05", datetime.datetime(2016, 3, 1, 9, 5)),
        ("01/07/2024 00:00", datetime.datetime(2024, 7, 1, 0, 0)),
        ("29/2/2024 23:59", datetime.datetime(2024, 2, 29, 23, 59)),
        ("31/11/2024 10:00", None),
        ("29/2/2023 10:00", None),
        ("3/7/24 9:05", None),
        ("3/7/2024 9:05:00", None),
        ("2024-07-03 09:05", None),
        ("3/7/2024 24:00", None),
        ("n/a", None),
        ("", None),
        (" ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_day_first(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


def test_round_half_even_and_format(spark):
    df = spark.createDataFrame([(0.625,), (0.615,), (62.5,), (63.5,), (7.000000000000001,)], "x double")
    rows = df.select(round_half_even(F.col("x"), 2).alias("r2"), format_fixed(F.col("x"), 0).alias("f0"),
                     format_fixed(F.col("x"), 1, "%").alias("f1")).collect()
    assert [r["f0"] for r in rows] == ["1", "1", "62", "64", "7"]
    assert rows[0]["r2"] == 0.62
    assert rows[4]["f1"] == "7.0%"


def _py_natural(s: str):
    return [int(t) if t.isdigit() else t.lower() for t in re.split(r"(\d+)", s)]


def test_natural_order_matches_python(spark):
    words = ["Cat 10", "cat 2", "Default", "Cat 1x", "Category 4", "Category 42", "category 12 ",
             "Category 012", "Category 12", "a", "", "10", "2", "Location 1", "location 01", "Zeta 3b 2"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r["w"] for r in df.orderBy(natural_key(F.col("w")), F.col("w")).collect()]
    want = sorted(words, key=lambda w: (_py_natural(w), w))
    assert got == want


def test_natural_sorted_arrays(spark):
    df = spark.createDataFrame([(["Sub 10", "Sub 2", "sub 1", "Sub 2"],), (None,)], "a array<string>")
    got = [r[0] for r in df.select(natural_sorted(F.col("a"))).collect()]
    assert got == [["sub 1", "Sub 2", "Sub 2", "Sub 10"], None]


def test_fixture_natural_example(spark):
    df = spark.createDataFrame([("Cat 10",), ("cat 2",), ("Default",), ("Cat 1x",)], "w string")
    got = [r["w"] for r in df.orderBy(natural_key(F.col("w")), F.col("w")).collect()]
    assert got == ["Cat 1x", "cat 2", "Cat 10", "Default"]
