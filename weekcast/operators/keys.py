"""Primary-key checks and key-based upserts for table writes."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """Raised before a write whose key columns hold NULLs or repeated values."""


def key_violations(df: DataFrame, keys: list[str], nullable: Collection[str] = ()) -> DataFrame:
    """One row per key value that is NULL in some row or occurs in more than one row; columns in ``nullable`` may be NULL.

    Columns: the key columns, n_rows (rows carrying the value), problem
    ('null' or 'repeated'). Counting is a grouped aggregation, combined per task
    before the shuffle, so a hot key costs one partial row per task.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys if k not in nullable])
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counted.where(any_null | (F.col("n_rows") > 1))
            .select(*keys, "n_rows", F.when(any_null, "null").otherwise("repeated").alias("problem")))


def require_valid_keys(df: DataFrame, keys: list[str], what: str = "table", nullable: Collection[str] = ()) -> None:
    """Raise ``KeyViolation`` when ``key_violations`` finds any row."""
    bad = key_violations(df, keys, nullable)
    if not bad.isEmpty():
        sample = [r.asDict() for r in bad.limit(5).collect()]
        raise KeyViolation(f"{what}: key {keys} has NULL or repeated values, e.g. {sample}")


def upsert(old: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` replace rows of ``old`` with the same key; other old rows stay.

    The batch must have a valid key (checked, raises ``KeyViolation``).
    """
    require_valid_keys(batch, keys, "upsert batch")
    kept = old.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*old.columns))
