"""One-pass plans equal the composition of their separately tested parts; jobs write and refuse as stated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from weekcast.operators import evaluate as ev
from weekcast.operators import forecast as fc
from weekcast.operators.keys import KeyViolation, upsert
from weekcast.plans import jobs, models
from weekcast.plans.models import SeriesPlan
from weekcast.sources.store import TableStore


@pytest.fixture(scope="module")
def plan(spark, sf001):
    return SeriesPlan.from_tables(spark, sf001)


def _same(a, b):
    cols = a.columns
    return diff_rows(spark_rows(a, cols), spark_rows(b.select(*cols), cols))


def test_best_model_report_equals_joined_reports(plan):
    ets = plan.train_arrays.select("vpn", fc.ets_auto(F.col("ys"), 12)["predicted_qty"].alias("predicted_qty"))
    composed = ev.best_model_report(plan.velocity_report, plan.report(ets), plan.report(plan.croston()))
    assert _same(plan.best_model_report, composed) is None


def test_routed_prediction_equals_union_of_routes(plan):
    best = plan.best_model()
    refit = (plan.full_arrays.join(best.where(F.col("best_model").isin("ets", "croston")), "vpn")
             .select("vpn", F.when(F.col("best_model") == "ets", fc.ets_auto(F.col("ys"), 12)["predicted_qty"])
                     .otherwise(fc.croston_forecast(F.col("ys"), 12)).alias("predicted_qty"),
                     F.col("best_model").alias("model")))
    composed = ev.route_predictions(best, refit, plan.velocity_predict)
    assert _same(plan.routed_prediction(), composed) is None
    assert _same(plan.routed_prediction(best), composed) is None


def test_routed_prediction_covers_every_vpn_once_and_is_non_negative(plan):
    routed = plan.routed_prediction()
    assert routed.count() == plan.weekly.select("vpn").distinct().count() == routed.select("vpn").distinct().count()
    assert routed.where((F.col("predicted_qty") < 0) | F.col("predicted_qty").isNull()).count() == 0


def test_ets_choice_equals_plain_smoothing_when_chosen(plan):
    chosen = plan.ets_choice().where((F.col("model") == "ses") & (F.col("alpha") == 0.1)).select("vpn", "predicted_qty")
    ses = plan.ses(0.1).join(chosen.select("vpn"), "vpn", "left_semi").select("vpn", "predicted_qty")
    assert _same(chosen, ses) is None


def test_table_store_refuses_bad_keys_and_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert store.write("t", df, keys=["k"]).count() == 2
    assert store.write("t", df.where("k = 1"), keys=["k"]).count() == 1
    assert store.read("t", 1).count() == 2
    with pytest.raises(KeyViolation):
        store.write("t", df.unionByName(df), keys=["k"])
    assert store.versions["t"] == 2


def test_report_round_trip_keeps_text_keys_and_rejects_unknown_mode(spark, sf001, tmp_path):
    back = jobs.report_csv_roundtrip(spark, sf001, out_dir=str(tmp_path / "reports"))
    assert dict(back.dtypes)["vpn"] == "string"
    assert any(r["vpn"].startswith("0") for r in back.collect())
    with pytest.raises(ValueError):
        jobs.report_csv_roundtrip(spark, sf001, out_dir=str(tmp_path / "reports2"), mode="evaluate")


def test_model_table_forecast_equals_direct_forecast(spark, sf001, tmp_path):
    table = jobs.croston_model_table(spark, sf001, out_dir=str(tmp_path / "models"))
    from_table = jobs.forecast_from_model_table(table, 12)
    assert _same(from_table, models.croston_forecast(spark, sf001)) is None


def test_ets_model_table_forecast_equals_direct_forecast(spark, sf001, plan, tmp_path):
    table = jobs.ets_model_table(spark, sf001, out_dir=str(tmp_path / "ets-models"))
    assert table.columns == ["vpn", "model", "alpha", "beta", "phi", "level", "trend", "aicc", "n", "trained_to"]
    from_table = jobs.ets_forecast_from_model_table(table, 12)
    direct = plan.ets_choice().select("vpn", "predicted_qty")
    assert _same(from_table, direct) is None
    chosen = plan.ets_choice().select("vpn", "model", "alpha", "beta", "phi")
    assert _same(table.select(*chosen.columns), chosen) is None


def test_ets_report_scores_chosen_forecast_against_holdout(spark, sf001, plan, tmp_path):
    report = jobs.ets_report_job(spark, sf001, out_dir=str(tmp_path / "ets-report"))
    assert report.columns == ["vpn", "actual", "predicted", "ape"]
    expected = (plan.ets_choice().select("vpn", F.col("predicted_qty").alias("predicted"))
                .join(plan.ground_truth.select("vpn", F.col("gt").alias("actual")), "vpn", "left")
                .select("vpn", F.coalesce("actual", F.lit(0.0)).alias("actual"), "predicted"))
    expected = expected.select(
        "*", F.when(F.col("actual") != 0, F.abs(F.col("predicted") / F.col("actual") - 1) * 100).alias("ape"))
    assert _same(report, expected) is None


def test_upsert_merge_equals_full_rebuild_and_is_idempotent(spark, sf001, tmp_path):
    once = jobs.sales_upsert_merge(spark, sf001, out_dir=str(tmp_path / "u1"))
    twice = jobs.sales_upsert_merge(spark, sf001, out_dir=str(tmp_path / "u2"), rounds=2)
    from weekcast.operators.mart import style_weekly_sales
    from weekcast.sources.tables import read_table
    from weekcast.params import DEFAULT_CUTOFF
    rebuild = style_weekly_sales(read_table(spark, sf001, "sales_detail"), DEFAULT_CUTOFF, with_lines=True)
    assert _same(once, rebuild) is None and _same(twice, rebuild) is None


def test_publish_job_runs_and_covers_mart_vpns(spark, sf001, tmp_path):
    out = jobs.publish_job(spark, sf001, out_dir=str(tmp_path / "pub"))
    assert set(out.columns) >= {"vpn", "predicted_qty", "history", "adjusted_predicted_qty"}
    assert out.select("vpn").distinct().count() == models.vpn_weekly_sales_count(spark, sf001)


def test_custom_model_plugin_matches_native_fold(plan):
    from weekcast.operators.custom import forecast_with

    def croston_loop(ys, h, a=0.1):
        q = p = None
        gap = 1.0
        for y in ys:
            if y > 0:
                q = y if q is None else a * y + (1 - a) * q
                p = gap if p is None else a * gap + (1 - a) * p
                gap = 1.0
            else:
                gap += 1
        return 0.0 if q is None else h * q / p

    custom = forecast_with(plan.train_arrays, croston_loop, name="croston_py")
    assert _same(custom.select("vpn", "predicted_qty"), plan.croston()) is None
    assert {r["model"] for r in custom.collect()} == {"croston_py"}


def test_key_check_refuses_write_of_table_with_repeated_keys(spark, sf001, tmp_path):
    bad = jobs.key_check_job(spark, sf001, out_dir=str(tmp_path / "checked"))
    assert bad.count() > 0
    assert not (tmp_path / "checked" / "sales_detail").exists()
    good = jobs.key_check_job(spark, sf001, table="partners", keys=("partner_id",), out_dir=str(tmp_path / "ok"))
    assert good.count() == 0 and (tmp_path / "ok" / "partners").exists()


def test_velocity_prediction_written_in_two_places(spark, sf001, tmp_path):
    out = tmp_path / "pred"
    table = jobs.velocity_prediction_job(spark, sf001, out_dir=str(out))
    published = spark.read.schema(jobs.PREDICTION_SCHEMA).option("header", True).csv(
        str(out / "published" / "prediction_2025-06-30"))
    assert _same(published, table.select("vpn", "predicted_qty")) is None


def test_a_second_store_reads_appends_and_upserts_what_the_first_wrote(spark, tmp_path):
    root = str(tmp_path / "shared")
    rows = "vpn string, qty int"
    TableStore(spark, root).write("sales", spark.createDataFrame([("a", 1), ("b", 2)], rows), keys=["vpn"])
    second = TableStore(spark, root)
    second.append("sales", spark.createDataFrame([("c", 3)], rows), keys=["vpn"])
    with pytest.raises(KeyViolation):
        second.append("sales", spark.createDataFrame([("c", 4)], rows), keys=["vpn"])
    third = TableStore(spark, root)
    assert sorted(map(tuple, third.read("sales").collect())) == [("a", 1), ("b", 2), ("c", 3)]
    third.write("sales", upsert(third.read("sales"), spark.createDataFrame([("a", 9)], rows), ["vpn"]), keys=["vpn"])
    assert sorted(map(tuple, TableStore(spark, root).read("sales").collect())) == [("a", 9), ("b", 2), ("c", 3)]
    assert TableStore(spark, root).read("sales", 1).count() == 2
