"""Edge rows for the column expressions."""

import hashlib

from pyspark.sql import functions as F

from farelens.functions import (
    airport_code,
    cabin_ordinal,
    clock_hour,
    clock_text,
    log_price,
    price_per_hour,
    split_bucket,
    stop_label,
    stops_text,
    time_period,
)


def test_clock_hour_accepts_only_whole_valid_times(spark):
    texts = ["08:05", "8:5", "23:59", "24:00", "Evening", None, " 08:05", "7.30", "TBD", "", "12:60", "0:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clock_hour("t")).collect()]
    assert got == [8, 8, 23, None, None, None, None, None, None, None, None, 0]


def test_clock_text_pads_parsed_times(spark):
    df = spark.createDataFrame([("8:5",), ("23:59",), ("TBD",)], "t string")
    assert [r[0] for r in df.select(clock_text("t")).collect()] == ["08:05", "23:59", None]


def test_time_period_boundaries_and_missing_hour(spark):
    hours = [4, 5, 11, 12, 16, 17, 21, 22, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(time_period("h")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night"]


def test_code_maps(spark):
    df = spark.createDataFrame([(0, "First"), (1, "economy"), (2, "Business"), (3, None), (None, "Economy")], "s long, c string")
    rows = df.select(stop_label("s"), cabin_ordinal("c"), stops_text("s")).collect()
    assert [tuple(r) for r in rows] == [
        ("Non-stop", 3, "Non-stop"), ("1 Stop", None, "1 Stop"), ("2+ Stops", 2, "2 Stops"),
        (None, None, "3 Stops"), (None, 0, None),
    ]


def test_airport_code_splits_only_on_spaced_em_dash(spark):
    labels = ["ABC — Alpha Field", "ABC", "ABC – Alpha", "ABC - Alpha", None, " abc  — x — y"]
    df = spark.createDataFrame([(v,) for v in labels], "v string")
    got = [r[0] for r in df.select(airport_code("v")).collect()]
    assert got == ["ABC", "ABC", "ABC – Alpha", "ABC - Alpha", None, " abc "]


def test_price_transforms(spark):
    df = spark.createDataFrame([(120.0, 90), (120.0, 0), (None, 60), (float("nan"), 60), (-1.0, 60), (-0.5, 60)], "p double, m long")
    rows = df.select(price_per_hour("p", "m"), log_price("p")).collect()
    assert rows[0][0] == 80.0
    assert rows[1][0] is None and rows[2][0] is None and rows[3][0] is None
    assert rows[3][1] is None and rows[4][1] is None and rows[5][1] is not None


def test_split_bucket_matches_md5_rule(spark):
    ids = [0, 1, 42, 5000100000, 9223372036854775807, -7]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [r[0] for r in df.select(split_bucket("id")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


def test_split_is_stable_under_repartitioning(spark, sf0001):
    from farelens.plans.modelling import train_test_split

    a = train_test_split(spark, sf0001)
    b = a.repartition(7, F.rand(3))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
