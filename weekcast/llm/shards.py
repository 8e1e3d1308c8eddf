"""Shards of nearly equal bytes, by longest-processing-time scheduling."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.common import plain_text, stored

ROW_BYTES = 16
PARTS = 20_000  # groups of at least this part of all bytes are scheduled by themselves, the others in this many bundles
RUNS = 500      # runs per shard in which rows are numbered


def schedule(sizes: list[tuple[int, int]], shards: int) -> list[int]:
    """Give each (key, size), largest first, to the shard with the least load; returns shards in the order of ``sizes``."""
    loads, out = [(0, s) for s in range(shards)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i][1], sizes[i][0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[i][1], shard))
        out[i] = shard
    return out


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes; equal texts share a shard.

    A row's size is the UTF-8 bytes of its text (NULL: none) plus 16. Groups of
    equal texts with at least 1/20,000 of all bytes are scheduled one by one.
    The smaller ones are bundled by hash first, so that the schedule has at
    most 40,000 entries for any number of documents, and shards differ by about
    one bundle. A group larger than a fair shard fills its shard alone.
    Returns per row ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot`` (its place there, from 0 without gaps). Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = stored(docs.select("doc_id", (F.octet_length(plain_text()) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                              F.crc32(plain_text().cast("binary")).alias("text_crc32"),
                              F.xxhash64(plain_text()).alias("group")), "shard-rows")
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    least = (rows.agg(F.sum("size")).first()[0] or 0) / PARTS
    groups = stored(groups.withColumn("large", F.col("bytes") >= least), "shard-groups")
    bundle = F.pmod(F.col("group"), F.lit(PARTS))
    units = groups.groupBy("large", F.when(F.col("large"), F.col("group")).otherwise(bundle).alias("unit")).agg(
        F.sum("bytes").alias("bytes")).collect()  # at most 2 * PARTS rows
    dealt = schedule([(u["unit"], u["bytes"]) for u in units], shards)
    plan = [(u["large"], u["unit"], s) for u, s in zip(units, dealt)]
    table = spark.createDataFrame(plan, "large boolean, unit long, shard int")
    large = F.broadcast(table.filter("large").select(F.col("unit").alias("group"), F.col("shard").alias("own")))
    small = F.broadcast(table.filter("NOT large").select(F.col("unit").alias("bundle"), F.col("shard").alias("shared")))
    placed = (rows.join(large, "group", "left").withColumn("bundle", bundle).join(small, "bundle", "left")
              .withColumn("shard", F.coalesce("own", "shared"))
              .withColumn("run", F.pmod(F.xxhash64("doc_id", "group"), F.lit(RUNS))))
    # Each run is numbered by its own task; the runs before it in the shard are counted once.
    counts = placed.groupBy("shard", "run").count()
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(counts.select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "group"))
    return placed.withColumn("place", within).join(starts, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
