"""Token ids in compact files: frequent ids get small numbers, small numbers few bytes.

Every block of a file stands alone. It ranks its ids by frequency and writes
each rank in one to four bytes. The byte counts stand apart, four to a control
byte, so that a reader finds all places by one table lookup and adds the bytes
up in bulk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.common import ids_as_text
from weekcast.llm.tokens import encoder, slices

BLOCK_TOKENS = 1_000_000
LARGE_ID = 2**22
#: Byte counts (1 to 4) of the four numbers that each control byte describes.
_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids to (ranked distinct ids, control bytes, data bytes)."""
    known = None
    if len(ids) and ids.max() >= LARGE_ID:  # beyond any vocabulary: numbered first, which takes a sort
        known, ids = np.unique(ids, return_inverse=True)
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), "<u4")
    rank[order] = np.arange(len(order))
    numbers = rank[ids]
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    four = np.zeros((-(-len(ids) // 4), 4), np.uint8)
    four.ravel()[:len(ids)] = extra
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    ranked = order if known is None else known[order]
    return ranked.astype("<u4").tobytes(), (four << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` was given."""
    counts = _COUNTS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(counts) - counts
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    numbers = padded[starts].astype(np.uint32)
    for k in range(1, 4):
        more = np.flatnonzero(counts > k)
        numbers[more] |= padded[starts[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[numbers]


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Encode every whole text and write the ids, in ascending ``doc_id``, to a new folder.

    The end id follows each document; NULL counts as empty. Documents are dealt
    out and sorted by id, so each task encodes one range into blocks of about a
    million ids. NULL ids come first; repeated rows are written each. Other
    columns are ignored. ``vocabulary``: a tokenizer file on every machine.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before, ids, names = TaskContext.get().partitionId(), 0, [], []

        def block() -> pd.DataFrame:
            lengths = [len(x) // 4 for x in ids]
            ranked, control, data = pack(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame({"part": [part], "before": [before], "n_tokens": [sum(lengths)], "doc_ids": [names], "lengths": [lengths],
                                 "ranked": [ranked], "control": [control], "data": [data]})
        for batch in batches:
            named = iter(batch["doc_id"])
            for texts in slices(batch["text"]):
                for found in encoder(vocabulary).encode(texts):
                    ids.append(found)
                    names.append(next(named))
                if sum(map(len, ids)) >= 4 * BLOCK_TOKENS:
                    yield (done := block())
                    before, ids, names = before + int(done["n_tokens"][0]), [], []
        if ids:
            yield block()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ids_as_text(ordered).mapInPandas(encode, "part int, before long, n_tokens long, doc_ids array<string>, lengths array<int>, "
                                                      "ranked binary, control binary, data binary")
    blocks.withColumn("doc_ids", F.col("doc_ids").cast(f"array<{id_type}>")).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder that ``write_tokens`` made: ``doc_id``, ``start`` (ids of all documents before), ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, as binary.
    """
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    # One row for each written partition, so few: their order is that of the ids.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids = unpack(b.ranked, b.control, b.data, b.n_tokens)
                ends = np.cumsum(b.lengths, dtype=np.int64)
                starts = ends - b.lengths
                yield pd.DataFrame({"doc_id": b.doc_ids, "start": b.first + b.before + starts,
                                    "ids": [ids[lo:hi].tobytes() for lo, hi in zip(starts, ends)]})
    named = blocks.withColumn("doc_ids", F.col("doc_ids").cast("array<string>")).join(F.broadcast(parts), "part")
    return named.mapInPandas(decode, "doc_id string, start long, ids binary").withColumn("doc_id", F.col("doc_id").cast(id_type))
