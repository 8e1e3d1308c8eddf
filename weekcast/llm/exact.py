"""Exact duplicates by a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch is reduced
to one row per digest, anti-joined with the index by a sort-merge join that
moves only the batch, and what is new is appended. The folder outlives the
session: a later run opens it and deduplicates against all earlier batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.common import join_groups, plain_text, stored

class DigestIndex:
    """Digest of every text seen so far, with the document that stands for it, in the folder ``path``.

    ``buckets`` must be the same whenever a folder is opened; let it grow with
    the corpus, so that a bucket fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets, self.name = spark, buckets, f"digest_index_{uuid.uuid4().hex[:12]}"
        self.path = path
        spark.sql(f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, texts: DataFrame) -> None:
        """Append those rows (digest, keep_id; one per digest) whose digest the index lacks."""
        new = texts.join(self.table().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        new = stored(new, "new-digests")  # a table can't be read while it is written
        (new.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.name))


def exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Say of every row which document stands for its text, and add the new texts to the index.

    A text that the index already holds is represented by the document there.
    Otherwise the greatest ``doc_id`` with that text stays. Returns per row
    ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with that text),
    ``kept`` and ``digest`` (SHA-256 of the text in UTF-8, 32 bytes). Texts are
    compared unchanged; NULL counts as empty. Rows alike in ``doc_id`` and text
    are both marked kept; a NULL id is the smallest. Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", F.unhex(F.sha2(plain_text(), 256)).alias("digest")), "digests")
    groups = stored(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                    "digest-groups")
    index.add(groups)
    known = groups.select("digest", "group_size").join(index.table(), "digest")
    joined = join_groups(rows, known, "digest", "group_size")
    return joined.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         "digest")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text that the index did not hold before.

    Only ids are joined with the documents. Rows whose ``doc_id`` is NULL or
    repeated can't be told apart by it; those few are matched by their text.
    """
    marked = stored(exact_duplicates(docs, index), "duplicates")
    unclear = marked.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").select("doc_id")
    gone = marked.filter("NOT kept").select("doc_id").unionByName(unclear)
    clear = docs.filter("doc_id IS NOT NULL").join(gone, "doc_id", "left_anti").select(docs.columns)
    if unclear.isEmpty():  # else all texts would be shuffled again for them
        return clear
    named, winners = docs.alias("d"), marked.filter("kept").select("doc_id", "digest").distinct().alias("w")
    same = F.col("d.doc_id").eqNullSafe(F.col("u.doc_id"))
    again = named.join(unclear.alias("u"), same, "left_semi").withColumn(
        "_text_digest", F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256))).alias("d")
    again = again.join(winners, F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
                       & (F.col("d._text_digest") == F.col("w.digest")), "left_semi").dropDuplicates(["_text_digest"])
    return clear.unionByName(again.select(docs.columns))
