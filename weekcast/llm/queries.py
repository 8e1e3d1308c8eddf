"""The text operators as queries over the ``documents`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import chat
from weekcast.llm.common import read
from weekcast.llm.decontaminate import benchmark_hits
from weekcast.llm.exact import DigestIndex, exact_duplicates
from weekcast.llm.jaccard import near_duplicates
from weekcast.llm.line_templates import drop_recurring_lines
from weekcast.llm.packing import pack_documents
from weekcast.llm.personal_data import personal_data
from weekcast.llm.ranked_search import ranked_search
from weekcast.llm.secrets import scan_secrets
from weekcast.llm.shards import shard_documents
from weekcast.llm.token_files import read_tokens, write_tokens
from weekcast.llm.toxicity import THRESHOLD, learn_lexicon, toxicity
from weekcast.session import run_dir

SHARDS = 40
SEQUENCE_TOKENS = 1024


def held_out() -> Column:
    """True for the third of all documents whose labels serve to measure, never to learn."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, of all documents, against a new index."""
    index = DigestIndex(spark, run_dir(spark, "digest-index"))
    found = exact_duplicates(read(spark, data_dir, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shard_documents(read(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def _span_summary(found: DataFrame, formats: tuple[str, ...]) -> DataFrame:
    """Number of spans of each known format, a digest of their places, and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"].isin(*formats))
    return found.select("doc_id", *map(number, formats), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    return _span_summary(scan_secrets(read(spark, data_dir, "documents")), ("assign", "access", "hex"))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    return _span_summary(personal_data(read(spark, data_dir, "documents")), ("email", "ip", "card", "phone"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text."""
    found = benchmark_hits(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the strings."""
    done = chat.format_conversations(turns)
    parsed = chat.parse_turns(F.col("formatted"))
    loss = chat.loss_text(F.col("formatted"), F.col("loss_spans"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", parsed.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a lexicon learned from two thirds of the labels; the other third is held out."""
    docs = read(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, read(spark, data_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and describe what the files give back."""
    path = run_dir(spark, "token-files")
    write_tokens(read(spark, data_dir, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), SEQUENCE_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without recurring boilerplate lines."""
    return drop_recurring_lines(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.9 or more on three-word n-grams."""
    found = near_duplicates(read(spark, data_dir, "documents"), words=3, percent=90)
    return found.select("doc_id", F.col("n_shingles").cast("long"), "component_id")
