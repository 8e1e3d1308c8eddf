"""Weekly style sales kept current from till lines arriving as a stream.

The stream reads till-line files as they land and sums each micro-batch per
(style, day) for valid dates, core stores and positive quantities. These small
totals are appended to ``<sink>/updates/batch_id=<id>``; nothing else is kept
between micro-batches, so late lines need no watermark and the job no state.
The trailing year of a cutoff is applied when the table is read: the same
stream serves every cutoff, also one later than the job's start.

A micro-batch replayed after a restart appends the same totals again; readers
take one row per (micro-batch, style, day), which keeps reading exactly-once.

``compact_weekly_sales`` folds the updates into a snapshot folder
``<sink>/snapshot-<id>`` covering batches up to ``id``, then records ``id`` in
``<sink>/snapshot_marks`` once the snapshot is complete. Readers take the
newest marked snapshot plus only the update partitions after it (partition
pruning on ``batch_id``), so reading costs the number of style-days, not the
age of the stream. Update partitions a snapshot covers are no longer read;
expiring them is left to the sink's retention policy.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekcast.functions.dates import lit_date, monday
from weekcast.operators.mart import core_sales_lines
from weekcast.params import DEFAULT_CUTOFF, HISTORY_DAYS, as_date
from weekcast.sources.tables import SCHEMAS

KEYS = ["style", "order_day"]
MEASURES = ["qty", "amt", "n_lines"]


def _append_day_totals(sink: str, lines: DataFrame, batch_id: int) -> None:
    totals = core_sales_lines(lines).groupBy(*KEYS).agg(
        F.sum("dtl_qty").alias("qty"), F.sum("amt_hkd").alias("amt"), F.count(F.lit(1)).alias("n_lines"))
    (totals.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("append").partitionBy("batch_id").parquet(f"{sink}/updates"))


def start_weekly_sales_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              max_files_per_trigger: int = 8, available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet till-line files under ``source`` (a folder or glob)."""
    lines = (spark.readStream.schema(SCHEMAS["sales_detail"])
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(partial(_append_day_totals, sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _snapshot_upto(spark: SparkSession, sink: str) -> int | None:
    """Last batch id covered by a completed snapshot, or None."""
    try:
        marks = spark.read.parquet(f"{sink}/snapshot_marks")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # never compacted
    return marks.agg(F.max("upto")).first()[0]


def _day_totals(rows: DataFrame, by=KEYS) -> DataFrame:
    """Day totals of all micro-batches, each counted once however often it was written, summed ``by`` style and day or by wider keys."""
    once = rows.groupBy("batch_id", *KEYS).agg(*[F.max(c).alias(c) for c in MEASURES])
    return once.groupBy(*by).agg(*[F.sum(c).alias(c) for c in MEASURES])


def _rows_after_snapshot(spark: SparkSession, sink: str, upto: int | None) -> DataFrame:
    updates = spark.read.parquet(f"{sink}/updates")
    if upto is None:
        return updates
    base = spark.read.parquet(f"{sink}/snapshot-{upto:020d}").withColumn("batch_id", F.lit(upto).cast("long"))
    return updates.where(F.col("batch_id") > upto).unionByName(base)


def current_weekly_sales(spark: SparkSession, sink: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Style-week totals of the cutoff's trailing year, as of the last completed micro-batch."""
    last = as_date(cutoff)
    days = _rows_after_snapshot(spark, sink, _snapshot_upto(spark, sink)).where(
        F.col("order_day").between(lit_date(last - dt.timedelta(days=HISTORY_DAYS)), lit_date(last)))
    return _day_totals(days, by=["style", monday("order_day").alias("order_week")])


def compact_weekly_sales(spark: SparkSession, sink: str) -> int | None:
    """Fold every update so far into a new snapshot; returns the last batch id it covers.

    Safe beside a running stream: only batches up to the greatest id present
    when compaction starts are folded in, and the snapshot counts only once its
    mark is written, after the snapshot itself.
    """
    upto = _snapshot_upto(spark, sink)
    rows = _rows_after_snapshot(spark, sink, upto)
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is None or last == upto:
        return upto
    folded = _day_totals(rows.where(F.col("batch_id") <= last))
    folded.write.mode("errorifexists").parquet(f"{sink}/snapshot-{last:020d}")
    spark.createDataFrame([(last,)], "upto long").write.mode("append").parquet(f"{sink}/snapshot_marks")
    return last
