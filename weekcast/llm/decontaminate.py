"""Benchmark passages in training documents, found by winnowing.

Of every few neighbouring word n-grams only the one with the least hash is kept
as a fingerprint, in documents and benchmark alike. Two texts that share a
passage of the guaranteed length share one of its fingerprints, so an equi-join
of fingerprints misses nothing. Each hit is then extended to the whole windows
around it, which are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import let, plain_text, stored

WINDOW = 10
GRAM = 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str = "text") -> Column:
    """Runs of letters, digits and all characters beyond ASCII, A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(plain_text(text), _UPPER, _LOWER), F.lit(WORD), F.lit(0))


def _counted(last: Column, use) -> Column:
    """``use(i)`` for i from 0 to ``last``; empty if ``last`` is negative."""
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), use)).otherwise(F.array())


def _gram_hashes(w: Column, gram: int) -> Column:
    return _counted(F.size(w) - gram, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(gram))))


def fingerprints(w: Column, length: int) -> Column:
    """Distinct winnowed hashes: every run of ``length`` words of ``w`` contains one of its own."""
    gram = min(GRAM, length)
    several = length - gram + 1
    def least(hashes: Column, i: Column) -> Column:
        near = [F.get(hashes, i + k) for k in range(several)]
        return F.least(*near) if several > 1 else near[0]
    return F.array_distinct(let(_gram_hashes(w, gram), lambda h: _counted(F.size(h) - several, lambda i: least(h, i))))


def _around(text: Column, hits: Column, length: int) -> Column:
    """The windows of ``length`` words that contain a hit, as struct(start, passage)."""
    return let(text, lambda w: _windows(w, hits, length))


def _windows(w: Column, hits: Column, length: int) -> Column:
    gram = min(GRAM, length)
    def starts(hashes: Column) -> Column:
        at = F.filter(_counted(F.size(hashes) - 1, lambda i: i), lambda i: F.array_contains(hits, F.get(hashes, i)))
        return F.array_distinct(F.flatten(F.transform(at, lambda i: F.sequence(
            F.greatest(F.lit(0), i - (length - gram)), F.least(i, F.size(w) - length)))))
    return F.transform(let(_gram_hashes(w, gram), starts), lambda s: F.struct(
        s.alias("start"), F.array_join(F.slice(w, s + 1, length), " ").alias("passage")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count, per document, the words inside any passage of a benchmark item.

    A passage is 10 consecutive words of an item; an item with fewer words, but
    not none, is one passage. Returns ``doc_id``, ``n_words``, ``n_hit`` (words
    inside at least one passage) and ``items`` (ids of items with a passage
    there, as sorted text). NULL and empty texts have no words; rows that share
    a ``doc_id``, or have none, count as parts of one document and share
    their hits. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words().alias("w")).filter(F.size("w") > 0)
    cut = let(F.col("w"), lambda w: F.when(F.size(w) < WINDOW, F.array(F.array_join(w, " "))).otherwise(
        _counted(F.size(w) - WINDOW, lambda i: F.array_join(F.slice(w, i + 1, WINDOW), " "))))
    passages = stored(items.select("item", F.least(F.size("w"), F.lit(WINDOW)).alias("length"), F.explode(cut).alias("passage"))
                      .groupBy("length", "passage").agg(F.collect_set("item").alias("items")), "passages")
    lengths = sorted(r[0] for r in passages.select("length").distinct().collect())  # 1 to 10 at most
    texts = docs.select("doc_id", "text")
    prints = stored(texts.select("doc_id", words().alias("w")).select(
        "doc_id", F.size("w").alias("n_words"), let(F.col("w"), lambda w: F.struct(
            F.lit(0).alias("none"), *(fingerprints(w, n).alias(f"of_{n}") for n in lengths))).alias("prints")), "fingerprints")
    found = []
    for n in lengths:
        known = passages.filter(F.col("length") == n)
        keys = stored(known.select(F.explode(fingerprints(F.split("passage", " "), n)).alias("print")).distinct(), "passage-prints")
        hits = prints.select("doc_id", F.explode(f"prints.of_{n}").alias("print")).join(keys, "print")
        hits = stored(hits.groupBy("doc_id").agg(F.collect_set("print").alias("hits")), "print-hits").withColumnRenamed("doc_id", "hit_id")
        near = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id"))).select("doc_id", "hits", words().alias("w")).select(
            "doc_id", F.explode(_around(F.col("w"), F.col("hits"), n)).alias("window"))
        found.append(near.select("doc_id", "window.*").join(known, "passage").select("doc_id", "start", "length", "items"))
    none = F.array().cast("array<string>")
    if not found:
        return prints.select("doc_id", "n_words", F.lit(0).alias("n_hit"), none.alias("items"))
    inside = F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))
    per_doc = reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(
        F.size(F.array_distinct(inside)).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")).withColumnRenamed("doc_id", "hit_id")
    return prints.join(per_doc, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))
