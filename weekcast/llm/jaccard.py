"""Near-duplicate documents: a similarity join on sets of word n-grams.

Two sets can only be as similar as asked if they share one of the first few
n-grams in any fixed order. With rare n-grams first, few documents meet there.
Sizes, places in that order and a bound on the difference of the rest rule out
most pairs that meet; each pair left is compared once.

A group of near copies would still be all pairs of it. So every n-gram first
links its documents to one of them, and only documents that are not yet in the
same component are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.common import ids_as_text, join_groups, stored, whole_groups
from weekcast.llm.components import components
from weekcast.llm.shingles import shingle_sets
from weekcast.llm.tokens import slices

COUNTERS = 2**22  # n-grams are counted by hash in so many counters, whatever their number
CHUNKS = 64
SKETCH = 256      # parts of the hash range in which the rest of two sets is compared
FINE = 4 * SKETCH  # sets of more n-grams differ in every such part, so they have a second sketch that grows with them


def _sets(batch: pd.DataFrame, words: int) -> Iterator[tuple[object, np.ndarray]]:
    named = iter(batch["doc_id"])
    for texts in slices(batch["text"], chars=1_000_000):  # numpy needs some 50 bytes a character
        for grams in shingle_sets(texts, words):
            yield next(named), grams


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(42)).astype(np.int64)


def gram_counts(docs: DataFrame, words: int) -> np.ndarray:
    """In how many documents the n-grams of each counter occur, over all documents: 2**22 numbers."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for _, grams in _sets(batch, words):
                np.add.at(total, _counter(grams), 1)
        yield pd.DataFrame({"chunk": range(CHUNKS), "counts": [compress(c.tobytes(), 1) for c in np.split(total, CHUNKS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"], batch["counts"]):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(decompress(counts), np.int32).astype(np.int64)
        yield pd.DataFrame({"chunk": [*totals], "counts": [t.clip(max=2**31 - 1).astype(np.int32).tobytes() for t in totals.values()]})
    schema = "chunk int, counts binary"
    sums = docs.select("doc_id", "text").mapInPandas(count, schema).repartition("chunk").mapInPandas(add, schema).collect()
    return np.concatenate([np.frombuffer(r["counts"], np.int32) for r in sorted(sums)]) if sums else np.zeros(COUNTERS, np.int32)


def _prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document the size and digest of its set, and the rarest n-grams, of which similar sets share one."""
    counts = gram_counts(docs, words)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, grams in _sets(batch, words):
                n = len(grams)
                # Sets too small to differ in one n-gram only match as a whole, by digest.
                length = n - -(-percent * n // 100) + 1 if 100 * n >= percent * (n + 1) else 0
                rare = grams[np.lexsort((grams, counts[_counter(grams)]))[:length]]
                rows.append((doc, n, blake2b(grams.tobytes(), digest_size=16).digest(), rare.view(np.int64), _sketch(grams), _fine_sketch(grams)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "digest", "prefix", "sketch", "fine"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = ids_as_text(docs.select("doc_id", "text")).mapInPandas(cut, "doc_id string, n int, digest binary, prefix array<long>, sketch binary, fine binary")
    return stored(found.withColumn("doc_id", F.col("doc_id").cast(kind)), "prefixes")


def _overlap(n: Column, m: Column, percent: int) -> Column:
    """The least intersection with which sets of ``n`` and ``m`` n-grams are similar enough."""
    return F.ceil(percent * (n + m) / (100 + percent))


def _sketch(grams: np.ndarray, parts: int = SKETCH) -> bytes:
    """One byte for each part of the hash range: parts that differ between two sets hold a difference each."""
    out = np.zeros(parts, np.uint8)
    np.bitwise_xor.at(out, (grams & np.uint64(parts - 1)).astype(np.int64), (grams >> np.uint64(56)).astype(np.uint8))
    return out.tobytes()


def _fine_sketch(grams: np.ndarray) -> bytes:
    """A sketch with a quarter as many parts as a large set has n-grams, up to a power of two; empty for other sets."""
    return _sketch(grams, 1 << (len(grams) // 4).bit_length()) if len(grams) > FINE else b""


def _differing(x: bytes, y: bytes) -> int:
    """Parts that differ between two fine sketches; the longer one is folded to the length of the other."""
    parts = min(len(x), len(y))
    if not parts:
        return 0
    a, b = (np.bitwise_xor.reduce(np.frombuffer(z, np.uint8).reshape(-1, parts)) for z in (x, y))
    return np.count_nonzero(a != b)


def _close(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (``a``, ``b``) whose sketches differ in no more parts than similar sets may."""
    def side(name: str) -> DataFrame:
        return groups.select(F.col("doc").alias(name), F.struct("n", "sketch", "fine").alias(f"of_{name}"))

    @F.pandas_udf("int")
    def parts(x: pd.Series, y: pd.Series) -> pd.Series:
        both = (np.frombuffer(b"".join(z), np.uint8).reshape(-1, SKETCH) for z in (x, y))
        return pd.Series(np.not_equal(*both).sum(1, dtype=np.int32))

    @F.pandas_udf("int")
    def fine_parts(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([*map(_differing, x, y)], dtype=np.int32)
    n, m = F.col("of_a.n"), F.col("of_b.n")
    most = n + m - 2 * _overlap(n, m, percent)
    full = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    return full.filter((parts("of_a.sketch", "of_b.sketch") <= most) & (fine_parts("of_a.fine", "of_b.fine") <= most)).select("a", "b")


def _similar(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the stored, distinct pairs (``a``, ``b``) whose sets are similar enough, each compared once."""
    kind = pairs.schema["a"].dataType.simpleString()
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-ids")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(doc, grams.tobytes()) for doc, grams in _sets(batch, words)], columns=["doc", "grams"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            same = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                same.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[np.array(same, bool), ["a", "b"]]
    sets = stored(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInPandas(fill, f"doc {kind}, grams binary"), "sets")
    full = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b")
    return stored(full.mapInPandas(compare, f"a {kind}, b {kind}"), "similar-pairs")


def _cross_pairs(meetings: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet in an n-gram, lie in different components and pass all filters."""
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(batches, ["gram"]):
            left, right = [], []
            for _, g in groups.groupby("gram", sort=False):
                doc, n, at, part = (g[c].to_numpy() for c in ("doc", "n", "at", "component"))
                rest = np.frombuffer(b"".join(g["sketch"]), np.uint8).reshape(len(g), SKETCH)
                names, sizes = np.unique(part, return_counts=True)
                for i in np.flatnonzero(part != names[sizes.argmax()]):
                    need = -(-percent * (n + n[i]) // (100 + percent))
                    fits = (part != part[i]) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))
                    fits &= np.minimum(n - at, n[i] - at[i]) >= need
                    near = np.flatnonzero(fits)
                    near = near[(rest[near] != rest[i]).sum(1) <= (n + n[i] - 2 * need)[near]]
                    left.append(np.minimum(doc[near], doc[i]))
                    right.append(np.maximum(doc[near], doc[i]))
            if left:
                yield pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)}).drop_duplicates()
    kind = meetings.schema["doc"].dataType.simpleString()
    return meetings.repartition("gram").sortWithinPartitions("gram").mapInPandas(meet, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``words``-word n-grams have a Jaccard similarity of at least ``percent``/100.

    Returns per row ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself
    included. A text with fewer words has them all as one n-gram; NULL, empty
    and blank texts have none and no links. Rows that share a ``doc_id`` share
    the links of all of them; rows without an id only take part in
    links between equal sets. Other columns are ignored.
    """
    found = _prefixes(docs, words, percent)
    groups = stored(found.filter("n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc"), *(F.first(c).alias(c) for c in ("n", "prefix", "sketch", "fine")), F.count("*").alias("copies")), "equal-sets")
    gram = Window.partitionBy("gram")
    meetings = groups.filter("doc IS NOT NULL").select("doc", "n", F.posexplode("prefix").alias("at", "gram"))
    # The document that has the n-gram foremost differs least from the others: it is their hub.
    meetings = stored(meetings.withColumn("members", F.count("*").over(gram)).filter("members > 1").withColumn(
        "hub", F.min(F.struct("at", "doc", "n")).over(gram)), "meetings")

    n, m = F.col("n"), F.col("hub.n")
    spokes = meetings.filter((F.col("doc") != F.col("hub.doc")) & (100 * F.least(n, m) >= percent * F.greatest(n, m))
                             & (F.least(n - F.col("at"), m - F.col("hub.at")) >= _overlap(n, m, percent)))
    pairs = spokes.select(F.least("doc", "hub.doc").alias("a"), F.greatest("doc", "hub.doc").alias("b"))
    compared = stored(_close(pairs, groups, percent), "pairs")
    links = _similar(compared, docs, words, percent)
    joined = components(links).withColumnRenamed("node", "doc")
    # Where only two met, they have been compared.
    placed = meetings.filter("members > 2").select("gram", "doc", "n", "at").join(joined, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    apart = placed.withColumns({"lowest": F.min("component").over(gram), "highest": F.max("component").over(gram)}).filter("lowest != highest")
    apart = apart.select("gram", "doc", "n", "at", "component").join(groups.select("doc", "sketch"), "doc")
    further = _close(_cross_pairs(apart, percent), groups, percent).join(compared, ["a", "b"], "left_anti")
    more = _similar(stored(further, "further-pairs"), docs, words, percent)
    final = components(joined.select(F.col("doc").alias("a"), F.col("component").alias("b")).unionByName(more)).withColumnRenamed("node", "doc")

    named = groups.select("digest", "doc", "copies").join(final, "doc", "left").select(
        "digest", "copies", F.coalesce("component", "doc").alias("component_id"))
    linked = join_groups(found.filter("n > 0").select("doc_id", "n", "digest"), named, "digest", "copies")
    alone = found.filter("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return linked.select("doc_id", "n", "component_id").unionByName(alone).withColumnRenamed("n", "n_shingles")
