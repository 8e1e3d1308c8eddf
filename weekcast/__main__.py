"""Run one weekcast job from the command line.

    spark-submit --py-files weekcast.zip weekcast/__main__.py publish \\
        --data /shared/tables --cutoff 2025-06-30 --out /shared/weekcast/run-2025-06-30

or ``python -m weekcast JOB ...`` with a local Spark. The session comes from
the submit settings (master, executors, ``spark.checkpoint.dir``); the
library's adaptive-execution settings are applied to it. Every job writes its
tables under ``--out`` (default: a new folder under the checkpoint folder) and
the folder and row count of its main table are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from weekcast.plans import jobs
from weekcast.session import RECOMMENDED_CONF

# Job name -> function of (spark, data_dir, cutoff=..., out_dir=...).
JOBS = {
    "mart_build": jobs.mart_build,
    "brand_review": jobs.brand_review,
    "trend_classification": jobs.trend_classification_job,
    "history_flag": jobs.history_flag_job,
    "train": jobs.train_job,
    "predict": jobs.predict_job,
    "publish": jobs.publish_job,
    "velocity_prediction": jobs.velocity_prediction_job,
    "croston_model_table": jobs.croston_model_table,
    "ets_model_table": jobs.ets_model_table,
    "arima_experiment": jobs.arima_experiment,
    "backtest": jobs.backtest_summary,
}

# Settings that are fixed when the session starts and cannot be changed on a running one.
STATIC_SETTINGS = ("spark.ui.showConsoleProgress",)


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="weekcast", description="Run one weekcast job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder with one <table>.parquet dataset per input table")
    parser.add_argument("--cutoff", default=None, help="cutoff date YYYY-MM-DD (default 2025-06-30)")
    parser.add_argument("--out", default=None, help="output folder (default: new folder under spark.checkpoint.dir)")
    return parser.parse_args(argv)


def run(spark: SparkSession, argv: list[str]):
    """Run the job named in ``argv`` on ``spark``; returns the job's main (written) table."""
    args = parse_args(argv)
    for key, value in RECOMMENDED_CONF.items():
        if key not in STATIC_SETTINGS:
            spark.conf.set(key, value)
    kwargs = {"out_dir": args.out}
    if args.cutoff:
        kwargs["cutoff"] = args.cutoff
    return JOBS[args.job](spark, args.data, **kwargs)


def main(argv: list[str] | None = None) -> int:
    spark = SparkSession.builder.appName("weekcast").getOrCreate()
    table = run(spark, sys.argv[1:] if argv is None else argv)
    files = table.inputFiles()
    print(f"{len(files)} file(s), {table.count()} rows; first: {files[0] if files else '-'}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
