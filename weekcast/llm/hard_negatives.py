"""Hard negatives from embeddings, scored exactly by products of small residues.

Components are whole numbers. Their matrices are multiplied modulo several small
primes, where every sum fits a float32, and the signed scores are put together
again by the Chinese remainder theorem. So the scores are exact and no order
depends on rounding, while the work runs in fast float32 products.

Anchors meet all rows in tiles: blocks of anchors against blocks of rows, one
task each, which pass on no more than the best few of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.common import stored

#: A sum of SLAB products of residues up to 125 stays below 2**24, where float32 still holds every whole number.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
SLAB = 1024
#: Largest score, so that its percentages fit 64 bits.
LARGEST = 2**56
#: Components in one block of rows and in one block of anchors.
ROW_BLOCK, ANCHOR_BLOCK = 2**19, 2**20
CHUNK = 2**22


def _balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime/2 and prime/2."""
    return x - prime * np.rint(x / prime)


def primes_for(bound: float) -> tuple[int, ...]:
    """As many primes as tell all whole numbers from -bound to bound apart."""
    if not bound <= LARGEST:
        raise ValueError("scores beyond 2**56 are not supported")
    product = 1
    for used, prime in enumerate(PRIMES, 1):
        product *= prime
        if product > 2 * bound + 1:
            break
    return PRIMES[:used]


def residues(matrix: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [_balanced(np.fmod(matrix, p), p).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """``left @ right.T`` as 64-bit integers, from the residues of both."""
    digits: list[np.ndarray] = []
    total, weight = 0, 1
    for a, b, prime in zip(left, right, primes):
        rest = 0.0
        for at in range(0, a.shape[1], SLAB):
            rest = _balanced(rest + (a[:, at:at + SLAB] @ b[:, at:at + SLAB].T).astype(np.float64), prime)
        for digit, earlier in zip(digits, primes):
            rest = _balanced((rest - digit) * pow(earlier, -1, prime), prime)
        digits.append(rest + np.zeros((len(a), len(b))))
        total = total + digits[-1].astype(np.int64) * weight
        weight *= prime
    return total


def _matrix(vectors: pd.Series, width: int, scale: float) -> np.ndarray:
    """Whole-number components, one row a vector; shorter vectors end in zeros."""
    found = np.zeros((len(vectors), width))
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    found[np.arange(width) < lengths[:, None]] = np.concatenate([*vectors, np.zeros(0)]).astype(np.float64)
    return np.floor(found * scale)


def _first(found: pd.DataFrame, keys: list[str], k: int) -> pd.DataFrame:
    found = found.sort_values([*keys, "score", "vec_id"], ascending=[*(True for _ in keys), False, True])
    return found[found.groupby(keys, sort=False).cumcount() < k]


def best_in_bands(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, k: int, scale: float) -> pd.DataFrame:
    """The first ``k`` rows of each anchor and each of its score bands, among rows of its own or of other labels.

    Rows come in ascending id, so a later row must beat the weakest of the
    ``k`` found so far; soon few do.
    """
    rows = rows.sort_values("vec_id")
    width = max(1, *map(len, anchors["vector"]), *map(len, rows["vector"]))
    left, right = _matrix(anchors["vector"], width, scale), _matrix(rows["vector"], width, scale)
    primes = primes_for(np.sqrt((left**2).sum(1).max()) * np.sqrt((right**2).sum(1).max()) * (1 + 1e-9) + 1)
    left, right = residues(left, primes), residues(right, primes)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy()[:, None], anchors["label"].to_numpy()[:, None]
    bands = [(i, j, b["low"], b["high"]) for i, found in enumerate(anchors["bands"]) for j, b in enumerate(found)]
    slots = 1 + max((j for _, j, _, _ in bands), default=-1)
    low, high = np.full((slots, len(anchors), 1), 2**62), np.full((slots, len(anchors), 1), -2**62)
    for i, j, least, most in bands:
        low[j, i], high[j, i] = least, most
    best = pd.DataFrame({"anchor": [], "band": [], "vec_id": [], "score": []}, dtype="int64")
    at, size, most = 0, 64, max(64, CHUNK // len(anchors))
    while at < len(ids):
        part = slice(at, at + size)
        scores = exact_products(left, [r[part] for r in right], primes)
        allowed = ((own_labels == labels[part]) == same_label) & (own_ids != ids[part])
        new = [best]
        for j in range(slots):
            i, column = np.nonzero(allowed & (scores >= low[j]) & (scores <= high[j]))
            new.append(pd.DataFrame({"anchor": i, "band": j, "vec_id": ids[part][column], "score": scores[i, column]}))
        best = _first(pd.concat(new), ["anchor", "band"], k)
        full = best[best.groupby(["anchor", "band"], sort=False).cumcount() == k - 1]
        low[full["band"], full["anchor"], 0] = full["score"] + 1
        at, size = at + size, min(2 * size, most)
    return best


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, scale: float) -> DataFrame:
    """``best_in_bands`` of all anchors against all rows: ``anchor_id``, ``band``, ``vec_id``, ``score``, ``rank``."""
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    m = anchors.count()
    n_rows, n_anchors = (max(1, ceil(count * max(1, width) / block)) for count, block in ((n, ROW_BLOCK), (m, ANCHOR_BLOCK)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        df = df.toDF(*df.columns)  # new columns, since both sides come from one table
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def tile(found_anchors: pd.DataFrame, found_rows: pd.DataFrame) -> pd.DataFrame:
        if not len(found_anchors) or not len(found_rows):
            return pd.DataFrame({"anchor_id": [], "band": [], "vec_id": [], "score": []}, dtype="int64")
        best = best_in_bands(found_anchors, found_rows, same_label, k, scale)
        return pd.DataFrame({"anchor_id": found_anchors["vec_id"].to_numpy()[best["anchor"]],
                             **{name: best[name].to_numpy() for name in ("band", "vec_id", "score")}})
    tiles = ["anchor_block", "row_block"]
    found = dealt(anchors, "anchor_block", n_anchors, "row_block", n_rows).groupBy(*tiles).cogroup(
        dealt(rows, "row_block", n_rows, "anchor_block", n_anchors).groupBy(*tiles)).applyInPandas(
        tile, "anchor_id long, band long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _percent_down(percent: int) -> Column:
    """``percent`` of the positive score, rounded down."""
    return F.expr(f"({percent} * positive_score - pmod({percent} * positive_score, 100)) div 100")


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: float = 256.0) -> DataFrame:
    """Rows of other labels that score close to an anchor's positives, but not too close.

    ``embeddings`` holds ``vec_id`` (long), ``embedding`` and ``label``;
    ``is_anchor`` is a condition on them. A score is the inner product of the
    components, each rounded down after multiplying by ``scale``; higher ones
    come first, ties by ``vec_id``. An anchor's positives are its first other
    rows of the same label. For each of them the first ``negatives`` rows of
    other labels are returned that score from ``low`` to ``high`` percent of it:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows without id or label, without a vector, or with a NULL or non-finite
    component take no part. Of rows that share an id, the one with the least
    label and vector does. Shorter vectors count as ending in zeros. Scores
    beyond 2**56 raise an error. Other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("is_anchor"))
    rows = stored(embeddings.filter(F.coalesce(usable, F.lit(False))).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                  .agg(F.min(row).alias("row")).select("vec_id", "row.*"), "embeddings")
    anchors = rows.filter("is_anchor").select("vec_id", "label", "vector")
    rows = rows.select("vec_id", "label", "vector")
    everything = F.array(F.struct(F.lit(-LARGEST).alias("low"), F.lit(LARGEST).alias("high")))
    near = stored(_search(rows, anchors.withColumn("bands", everything), True, positives, scale)
                  .select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    band = F.struct("rank", (-_percent_down(-low)).alias("low"), _percent_down(high).alias("high"))
    banded = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(band)).alias("bands"))
    wanted = anchors.join(banded, "vec_id")
    found = _search(rows, wanted, False, negatives, scale).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return found.join(near.withColumn("band", F.col("rank") - 1).drop("rank"), ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
