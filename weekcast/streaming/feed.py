"""Latest in-stock home-region styles maintained from the daily product feed read as a stream.

The current set is the feed rows of the greatest load date seen so far (over
all regions) that are in the home region with stock >= 1. A micro-batch with
a later date replaces the set; one with the same date adds its rows; older
dates change nothing.

The sink keeps two appended datasets per micro-batch attempt:
``rows`` (qualifying rows of the batch's greatest date) and ``dates`` (that
date), the latter written last as the attempt's completion mark. Reading takes
one complete attempt per batch id, so a micro-batch replayed after a restart
is never counted twice, and repeated feed rows stay repeated.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekcast.params import HOME_REGION
from weekcast.sources.tables import SCHEMAS


def _write_batch(sink: str, region: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (its latest date, then its rows): keep the
        # three needed columns of it for the length of this write only.
        kept = batch.select("load_date", "region", "lc_style_code", "stock_level").persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            latest = kept.agg(F.max("load_date")).first()[0]
            if latest is None:
                return
            attempt = uuid.uuid4().hex
            tag = {"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)}
            rows = (kept.where((F.col("load_date") == latest) & (F.col("region") == region)
                               & (F.col("stock_level") >= 1))
                    .select("load_date", F.col("lc_style_code").alias("style"), "stock_level"))
            rows.withColumns(tag).write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{sink}/rows")
            (batch.sparkSession.createDataFrame([(latest,)], "load_date string").withColumns(tag)
             .write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{sink}/dates"))
        finally:
            kept.unpersist()
    return write


def start_latest_stock_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                              region: str = HOME_REGION, max_files_per_trigger: int = 1,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet feed files under ``source`` (a folder or glob)."""
    feed = (spark.readStream.schema(SCHEMAS["product_feed"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    writer = (feed.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_write_batch(sink, region)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_latest_stock(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of the greatest load date seen, from one complete attempt per micro-batch.

    The small ``dates`` log names the micro-batches that carry the greatest
    date; only their ``rows`` partitions are read (partition pruning on
    ``batch_id``), so reading does not grow with the age of the stream.
    """
    empty = spark.createDataFrame([], "style string, stock_level bigint")
    try:
        dates = spark.read.parquet(f"{sink}/dates")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty  # nothing has arrived yet
    chosen = dates.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    marks = dates.join(chosen, ["batch_id", "attempt"])
    latest = marks.agg(F.max("load_date")).first()[0]
    # Only the micro-batches of one date share the greatest date: their ids prune the read.
    keep = [(r["batch_id"], r["attempt"]) for r in
            marks.where(F.col("load_date") == latest).select("batch_id", "attempt").collect()]
    if latest is None or not keep:
        return empty
    rows = spark.read.parquet(f"{sink}/rows")
    attempts = spark.createDataFrame(keep, "batch_id long, attempt string")
    rows = (rows.where(F.col("batch_id").isin([b for b, _ in keep]))
            .join(attempts, ["batch_id", "attempt"], "left_semi"))
    return rows.where(F.col("load_date") == latest).select("style", "stock_level")
