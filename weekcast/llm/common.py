"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.session import run_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows under the session's shared checkpoint folder and read them back.

    Later steps then start from files that every machine sees, so a lost
    executor costs its own tasks only, and nothing is computed twice.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` names it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def plain_text(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def ids_as_text(df: DataFrame) -> DataFrame:
    """The rows with ``doc_id`` as text: beside a NULL, pandas would turn whole numbers into rounded floats."""
    return df.withColumn("doc_id", F.col("doc_id").cast("string"))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``keys``, so that each holds all rows of every key in it."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(batch):
            last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
            rest, done = batch[last], batch[~last]
            if len(done):
                yield done
    if rest is not None:
        yield rest


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of rows with their groups (one row per ``key``), where a group may hold a third of all rows.

    Groups with at least 1/1000 of the rows, by column ``size``, are at most
    1000: they are broadcast. The others are joined by a shuffle.
    """
    least = max(rows.count() / 1000, 2)
    large = groups.filter(F.col(size) >= least)
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).unionByName(others.join(groups.filter(F.col(size) < least), key))
