"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept and drops whole documents: toxic
ones, exact copies, near copies, and those with benchmark passages. The last
stage packs the rest. Between stages the documents are written to shared
storage, so a failure costs one stage.

Columns other than ``doc_id`` and ``text`` pass through unread. Documents
without text stay until they turn out to be copies of each other. Every row
stands or falls by itself, also if its ``doc_id`` is NULL or repeated: from exact
copies to decontamination, a further column numbers the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.common import read, stored
from weekcast.llm.decontaminate import benchmark_hits
from weekcast.llm.exact import DigestIndex, drop_exact_duplicates
from weekcast.llm.jaccard import near_duplicates
from weekcast.llm.packing import pack_documents
from weekcast.llm.queries import SEQUENCE_TOKENS, held_out
from weekcast.llm.toxicity import THRESHOLD, learn_lexicon, toxicity
from weekcast.session import run_dir, temporary_folders


ROW = "_row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored number that is unique for each row; as they are if an earlier stage gave them one."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _by_row(docs: DataFrame) -> DataFrame:
    """Row numbers as ``doc_id``, and texts."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose row number is not among the ``doc_id`` found."""
    rows = stored(found.select(F.col("doc_id").alias(ROW)).distinct(), "dropped")
    return docs.join(rows, ROW, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, by a lexicon learned from the labelled ones."""
    lexicon = learn_lexicon(docs, read(spark, sf_dir, "labels").filter(~held_out()))
    return docs.filter(toxicity("text", lexicon) < THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, and number the rows that stay."""
    kept = drop_exact_duplicates(docs, DigestIndex(spark, run_dir(spark, "digest-index")))
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group linked by a similarity of 0.8 on five-word n-grams."""
    docs = _numbered(docs)
    linked = stored(near_duplicates(_by_row(docs)).filter("doc_id != component_id").select("doc_id", "component_id"), "near-copies")
    members = linked.union(linked.select(F.col("component_id").alias("doc_id"), "component_id").distinct())
    named = members.join(docs.select(F.col(ROW).alias("row"), F.col("doc_id").alias("id")), F.col("doc_id") == F.col("row"))
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first"))
    return _without(docs, members.join(first.select(F.col("first.row").alias("doc_id")), "doc_id", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    docs = _numbered(docs)
    return _without(docs, benchmark_hits(_by_row(docs), read(spark, sf_dir, "benchmark")).filter("n_hit > 0")).drop(ROW)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of at most 1024 tokens."""
    return pack_documents(docs, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"stage-{name}")
        with temporary_folders(spark):  # what a stage stores on its way goes once its result is written
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
