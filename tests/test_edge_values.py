"""Values at the edge of what the rules expect."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions.calendar import HK_GENERAL_HOLIDAYS, holiday_table
from weekcast.operators import forecast, publish
from weekcast.operators.mart import brand_vpn_count
from weekcast.operators.traffic import holiday_weeks
from weekcast.sources.store import read_report, write_report


def test_keys_survive_report_files(spark, tmp_path):
    keys = [" A1", "A1 ", "   ", '"q"', "a,b", "back\\slash", "007", 'x"y\\']
    schema = T.StructType([T.StructField("vpn", T.StringType()), T.StructField("actual", T.DoubleType())])
    report = spark.createDataFrame([(k, 1.0) for k in keys], schema)
    write_report(report, str(tmp_path), "train", dt.date(2025, 6, 30), "m")
    found = read_report(spark, str(tmp_path), schema, "train", dt.date(2025, 6, 30), "m").collect()
    assert sorted(r["vpn"] for r in found) == sorted(keys)


def test_ar1_of_a_constant_fractional_lag_is_the_mean(spark):
    ys = [1.1] * 25 + [5.0]
    got = spark.range(1).select(forecast.ar1_forecast(F.array(*map(F.lit, ys)))).first()[0]
    assert got == pytest.approx(12 * sum(ys) / 26)


def test_oversized_display_quantity_is_null(spark):
    lines = spark.createDataFrame([("a", "100000", "100000", None), ("b", " 3 ", "4", None)],
                                  "vpn string, min_display string, stores string, lead_weeks double")
    assert {r["vpn"]: r["total_display_qty"] for r in publish.display_qty(lines).collect()} == {"a": None, "b": 12}


def test_weeks_outside_the_holiday_list_are_unknown(spark):
    weeks = spark.createDataFrame([(dt.date(2025, 12, 22),), (dt.date(2025, 3, 3),), (dt.date(2027, 1, 4),)], "week_start_date date")
    found = holiday_weeks(weeks, holiday_table(spark, HK_GENERAL_HOLIDAYS))
    assert {r[0].year * 100 + r[0].month: r["holiday"] for r in found.collect()} == {202512: 1, 202503: 0, 202701: None}


def test_approximate_counts_stay_within_five_percent(spark):
    sizes = [*range(1, 60), 300, 5000]
    rows = spark.createDataFrame([(str(n), n) for n in sizes], "brand_code string, n int").select(
        "brand_code", F.lit("x").alias("brand_name"), F.lit(1).alias("category"), F.explode(F.sequence(F.lit(1), "n")).alias("vpn"))
    rows = rows.withColumn("vpn", F.concat_ws("-", "brand_code", "vpn"))
    assert all(abs(r["vpn_count"] - int(r["brand_code"])) <= 0.05 * int(r["brand_code"]) for r in brand_vpn_count(rows, approximate=True).collect())
