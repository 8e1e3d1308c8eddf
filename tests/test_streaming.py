"""Streams over small landed files: restarts and compaction leave the batch result."""

from __future__ import annotations

import datetime as dt
import re

from compare import diff_rows, spark_rows
from weekcast.operators import mart as m
from weekcast.params import DEFAULT_CUTOFF
from weekcast.sources.tables import SCHEMAS
from weekcast.streaming import feed, sales

T1, T2, T3 = (dt.datetime(2025, 6, d, 12) for d in (20, 25, 30))

# Made-up till lines for the test: late, repeated, bad-date, wrong-store and
# out-of-window lines are among them.
SALES_CHUNKS = [
    [(1, "S1", "20250602", 2.0, 20.0, "148", T1),
     (2, "S1", "20250603", 1.0, None, "168", T1),
     (3, "S2", "20250609", 3.0, 30.0, "188", T1),
     (4, "S2", "20250609", 1.0, 5.0, "999", T1),
     (5, "S3", "2025x609", 1.0, 5.0, "148", T1)],
    [(6, "S1", "20250604", 4.0, 40.0, "148", T2),
     (6, "S1", "20250604", 4.0, 40.0, "148", T2),
     (7, "S2", "20250609", 0.0, 0.0, "148", T2),
     (8, "S 4", "20250616", 1.5, 15.0, "210", T2),
     (9, "S1", "20230101", 1.0, 1.0, "148", T2)],
    [(10, "S2", "20250610", 2.0, None, "228", T3),
     (11, "S5", "20250630", 1.0, 10.0, "148", T3),
     (12, "S5", "20250701", 1.0, 10.0, "148", T3)],
]

# Made-up daily feed rows: a later date replaces the set, the same date adds to
# it, an older date changes nothing, and the latest date is taken over all regions.
FEED_CHUNKS = [
    [("A", "20250601", "hk", 2, 10.0), ("B", "20250601", "hk", 0, 10.0),
     ("C", "20250601", "cn", 5, 10.0), ("D", "20250531", "hk", 1, 10.0)],
    [("E", "20250601", "hk", 3, 12.0), ("A", "20250601", "hk", 2, 10.0)],
    [("F", "20250530", "hk", 9, 9.0)],
    [("G", "20250602", "hk", 4, 8.0), ("H", "20250602", "cn", 1, 8.0)],
]


def _same(a, b):
    cols = a.columns
    return diff_rows(spark_rows(a, cols), spark_rows(b.select(*cols), cols))


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_sales_stream_survives_restarts_and_compaction(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / p) for p in ("landing", "sink", "ckpt"))
    schema = SCHEMAS["sales_detail"]
    landed = []
    for i, chunk in enumerate(SALES_CHUNKS):
        _land(spark, chunk, schema, f"{landing}/chunk_{i:03d}")
        landed += chunk
        sales.start_weekly_sales_stream(spark, f"{landing}/chunk_*", sink, ckpt).awaitTermination()
        batch = m.style_weekly_sales(spark.createDataFrame(landed, schema), DEFAULT_CUTOFF, with_lines=True)
        assert _same(sales.current_weekly_sales(spark, sink), batch) is None, i
        if i >= 1:
            upto = sales.compact_weekly_sales(spark, sink)
            assert upto is not None
            assert _same(sales.current_weekly_sales(spark, sink), batch) is None, i
            assert sales.compact_weekly_sales(spark, sink) == upto
        later = DEFAULT_CUTOFF + dt.timedelta(days=7)  # a line of the first days of July counts from here on
        batch = m.style_weekly_sales(spark.createDataFrame(landed, schema), later, with_lines=True)
        assert _same(sales.current_weekly_sales(spark, sink, later), batch) is None, i
    older = sales._rows_after_snapshot(spark, sink, upto).where(f"batch_id < {upto}")
    assert older.count() == 0


def test_weekly_sales_are_summed_straight_from_the_micro_batches(spark, tmp_path):
    # Made-up totals: the first micro-batch was written twice, some amounts and one style are missing.
    rows = [("S1", 2, 4.0, 40.0, 2, 0), ("S1", 2, 4.0, 40.0, 2, 0), ("S1", 3, 1.0, None, 1, 0), ("S1", 2, 2.0, None, 1, 1),
            ("S1", 9, 8.0, None, 1, 1), (None, 3, 5.0, 50.0, 1, 1)]
    schema = "style string, order_day date, qty double, amt double, n_lines long, batch_id long"
    for part in (rows[:1], rows[1:]):
        days = spark.createDataFrame([(style, dt.date(2025, 6, day), *rest) for style, day, *rest in part], schema)
        days.write.mode("append").partitionBy("batch_id").parquet(f"{tmp_path}/updates")
    found = sales.current_weekly_sales(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange hashpartitioning", plan)) == 2  # one to count each total once, one to sum the weeks
    first, second = dt.date(2025, 6, 2), dt.date(2025, 6, 9)
    assert {tuple(r) for r in found.collect()} == {("S1", first, 7.0, 40.0, 4), ("S1", second, 8.0, None, 1), (None, first, 5.0, 50.0, 1)}


def test_feed_stream_keeps_latest_date_set(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / p) for p in ("landing", "sink", "ckpt"))
    schema = SCHEMAS["product_feed"]
    landed = []
    for i, chunk in enumerate(FEED_CHUNKS):
        _land(spark, chunk, schema, f"{landing}/chunk_{i:03d}")
        landed += chunk
        feed.start_latest_stock_stream(spark, f"{landing}/chunk_*", sink, ckpt).awaitTermination()
        batch = m.in_stock_latest(spark.createDataFrame(landed, schema)).select("style", "stock_level")
        assert _same(feed.current_latest_stock(spark, sink), batch) is None, i
