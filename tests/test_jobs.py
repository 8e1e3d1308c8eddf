"""Jobs without fixed output, checked against the separately tested parts they compose."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from weekcast.operators import forecast as fc
from weekcast.params import DEFAULT_CUTOFF, shift_months
from weekcast.plans import jobs, mart
from weekcast.plans.jobs import MODEL_REPORT_SCHEMA, PREDICTION_SCHEMA
from weekcast.plans.models import SeriesPlan
from weekcast.sources.store import read_report


@pytest.fixture(scope="module")
def plan(spark, sf001):
    return SeriesPlan.from_tables(spark, sf001)


def _same(a, b):
    cols = a.columns
    return diff_rows(spark_rows(a, cols), spark_rows(b.select(*cols), cols))


def test_approx_vpn_count_within_five_percent_of_exact(spark, sf001):
    keys = ["brand_code", "brand_name", "category"]
    exact = {tuple(r[k] for k in keys): r["vpn_count"] for r in mart.brand_vpn_count(spark, sf001).collect()}
    approx = {tuple(r[k] for k in keys): r["vpn_count"] for r in mart.approx_brand_vpn_count(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_intermittent_experiment_scores_each_model_by_its_own_forecast(spark, sf001, plan):
    got = jobs.intermittent_experiment(spark, sf001)
    models_ = {"adida": plan.adida(), "croston": plan.croston(), "imapa": plan.imapa(), "tsb": plan.tsb()}
    expected = plan.train_arrays.select("vpn").join(plan.ground_truth, "vpn", "left")
    for name, df in models_.items():
        expected = expected.join(df.select("vpn", F.col("predicted_qty").alias(name)), "vpn", "left")
    for name in models_:
        expected = expected.withColumn(f"{name}_ape", F.when(F.col("gt") != 0,
                                                             F.abs(F.col(name) / F.col("gt") - 1) * 100))
    assert _same(got, expected) is None
    assert got.count() == plan.valid.count()


def test_train_job_writes_best_report_and_one_report_per_model(spark, sf001, plan, tmp_path):
    root = tmp_path / "train"
    best = jobs.train_job(spark, sf001, out_dir=str(root))
    assert _same(best, plan.best_model_report) is None
    reports = f"{root}/reports"
    for model, column in (("ets_models", "ets_predicted_qty"), ("croston_models", "croston_predicted_qty")):
        back = read_report(spark, reports, MODEL_REPORT_SCHEMA, "train", DEFAULT_CUTOFF, model)
        fitted = plan.best_model_report.where(F.col(column).isNotNull())
        assert back.count() == fitted.count()
        assert _same(back.select("vpn", "predicted"),
                     fitted.select("vpn", F.col(column).alias("predicted"))) is None


def test_predict_job_routes_rounds_and_writes_twice(spark, sf001, plan, tmp_path):
    root = tmp_path / "predict"
    table = jobs.predict_job(spark, sf001, out_dir=str(root))
    assert _same(table, plan.routed_prediction(plan.best_model())) is None
    copy = (spark.read.schema(PREDICTION_SCHEMA).option("header", True)
            .csv(f"{root}/published/prediction_{DEFAULT_CUTOFF.isoformat()}"))
    assert _same(copy, table.select("vpn", "predicted_qty")) is None
    assert table.where((F.col("predicted_qty") < 0) | (F.col("predicted_qty") != F.round("predicted_qty"))).count() == 0
    chosen = {r["vpn"]: r["best_model"] for r in plan.best_model().collect()}
    valid = {r["vpn"] for r in plan.valid.collect()}
    for r in table.collect():
        want = chosen.get(r["vpn"]) if r["vpn"] in valid and chosen.get(r["vpn"]) in ("ets", "croston") else "sales_vel"
        assert r["model"] == want, r["vpn"]


def test_croston_state_table_forecast_uses_no_refit(plan):
    states = plan.train_arrays.select("vpn", fc.croston_state(F.col("ys")).alias("st"))
    from_states = states.select("vpn", fc.croston_from_state(F.col("st.q"), F.col("st.p"), 12).alias("predicted_qty"))
    assert _same(from_states, plan.croston()) is None



def test_backtest_summary_equals_brute_force_over_cutoffs(spark, sf001, plan, tmp_path):
    got = {(r["cutoff"], r["model"]): r for r in
           jobs.backtest_summary(spark, sf001, origins=3, out_dir=str(tmp_path / "bt")).collect()}
    cutoffs = [shift_months(DEFAULT_CUTOFF, -k) for k in range(3)]
    assert {c for c, _ in got} == set(cutoffs) and len(got) == 9
    for c in cutoffs:
        rows = jobs.train_job(spark, sf001, cutoff=c, out_dir=str(tmp_path / f"train-{c}")).collect()
        for model, col in (("sales_vel", "vel_mape"), ("ets", "ets_mape"), ("croston", "croston_mape")):
            apes = sorted(r[col] for r in rows if r[col] is not None)
            g = got[(c, model)]
            assert g["vpns"] == len(apes) and g["chosen"] == sum(r["best_model"] == model for r in rows)
            if apes:
                assert g["mean_ape"] == pytest.approx(sum(apes) / len(apes))
                assert g["median_ape"] == pytest.approx(apes[math.ceil(len(apes) / 2) - 1])
            else:
                assert g["mean_ape"] is None and g["median_ape"] is None


def test_command_line_runs_a_job_into_the_given_folder(spark, sf001, tmp_path):
    from weekcast.__main__ import parse_args, run
    out = str(tmp_path / "cli")
    table = run(spark, ["history_flag", "--data", sf001, "--cutoff", "2025-06-30", "--out", out])
    assert table.inputFiles() and all(out in f for f in table.inputFiles())
    assert _same(table, jobs.history_flag_job(spark, sf001, out_dir=str(tmp_path / "direct"))) is None
    with pytest.raises(SystemExit):
        parse_args(["no_such_job", "--data", sf001])


def test_mart_build_tables_equal_the_lazy_mart_queries(spark, sf001, tmp_path):
    from weekcast.sources.store import TableStore
    out = jobs.build_mart(spark, sf001, DEFAULT_CUTOFF, TableStore(spark, str(tmp_path / "mart")))
    assert _same(out["week_coverage"], mart.week_coverage(spark, sf001)) is None
    assert _same(out["sales"], mart.vpn_weekly_sales(spark, sf001)) is None
    assert _same(out["vpn_style_map"], mart.vpn_style_map(spark, sf001)) is None
    assert _same(out["in_stock_latest"], mart.in_stock_latest(spark, sf001)) is None


def test_jobs_start_from_a_stored_mart(spark, sf001, tmp_path):
    mart_dir, nowhere = str(tmp_path / "stored"), str(tmp_path / "no-tables")
    jobs.mart_build(spark, sf001, out_dir=mart_dir)
    for job in (jobs.history_flag_job, jobs.train_job):
        assert _same(job(spark, nowhere, mart_dir=mart_dir), job(spark, sf001)) is None
