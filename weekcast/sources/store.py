"""Versioned Parquet tables and report CSV folders under one output root.

``TableStore`` writes each table as a new folder (never over an existing
one) and reads the written rows back, which also cuts the lineage of the plan
that produced them. With declared keys the check reads only the key columns
back from the written files, so the rows are computed once and never cached;
the write becomes the table's next version only when the keys are clean.
``write_report`` lays out header CSV reports by mode, cutoff and model, and
replaces only that report's folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.operators.keys import require_valid_keys

MODES = ("train", "predict")

# Keys keep their outer spaces, quotes and backslashes in files.
CSV_FORMAT = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


class TableStore:
    """Versioned tables under ``root``, shared by all runs that open the same folder.

    Every write goes to a new folder ``root/<name>/attempt-<id>``. Only when its
    declared keys are free of NULLs and repeats is it recorded as the next
    version in ``root/<name>/versions``; a refused or broken write leaves the
    old version current. One run writes a table at a time; any number may read.
    ``versions[name]`` is the newest version of a table that this store has used.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions: dict[str, int] = {}
        self._paths: dict[tuple[str, int], str] = {}

    def _open(self, name: str) -> None:
        """Learn the versions that earlier runs recorded: one short row for each write."""
        if name in self.versions:
            return
        try:
            marks = self.spark.read.schema("version int, folder string").parquet(f"{self.root}/{name}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return  # never written
        self._paths |= {(name, r["version"]): f"{self.root}/{name}/{r['folder']}" for r in marks.collect()}
        self.versions[name] = max(version for table, version in self._paths if table == name)

    def path(self, name: str, version: int | None = None) -> str:
        self._open(name)
        return self._paths[(name, self.versions[name] if version is None else version)]

    def write(self, name: str, df: DataFrame, keys: list[str] | None = None,
              partition_by: list[str] | None = None, nullable: list[str] | None = None) -> DataFrame:
        """Write a new version of ``name``; refuse it when declared keys are repeated, or NULL but for those in ``nullable``."""
        self._open(name)
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/{name}/{attempt}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        if keys:
            require_valid_keys(self.spark.read.parquet(folder), keys, name, nullable or ())
        version = self.versions.get(name, 0) + 1
        mark = self.spark.range(1, numPartitions=1).select(F.lit(version).alias("version"), F.lit(attempt).alias("folder"))
        mark.write.mode("append").parquet(f"{self.root}/{name}/versions")
        self._paths[(name, version)] = folder
        self.versions[name] = version
        return self.read(name)

    def append(self, name: str, df: DataFrame, keys: list[str] | None = None) -> DataFrame:
        """Write the current rows and those of ``df`` as the next version."""
        return self.write(name, self.read(name).unionByName(df), keys)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))


def write_report(df: DataFrame, root: str, mode: str, cutoff: dt.date, model: str) -> str:
    """Write a header CSV report under root/mode=<mode>/cutoff=<cutoff>/model=<model>.

    Only that report's folder is replaced (dynamic partition overwrite); an
    unknown mode raises ``ValueError``. Returns the report folder.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    tagged = df.withColumns({"mode": F.lit(mode), "cutoff": F.lit(cutoff.isoformat()), "model": F.lit(model)})
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_FORMAT).partitionBy("mode", "cutoff", "model").csv(root))
    return f"{root.rstrip('/')}/mode={mode}/cutoff={cutoff.isoformat()}/model={model}"


def read_report(spark: SparkSession, root: str, schema: T.StructType, mode: str, cutoff: dt.date,
                model: str) -> DataFrame:
    """Read one report back with a fixed schema, so digit-only keys stay text."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    folder = f"{root.rstrip('/')}/mode={mode}/cutoff={cutoff.isoformat()}/model={model}"
    return spark.read.schema(schema).options(**CSV_FORMAT).csv(folder)


def write_csv_folder(df: DataFrame, folder: str, numbered: bool = False) -> str:
    """Write a result as header CSV parts into a new folder, and return it.

    An existing folder is never touched: the write fails, or with ``numbered``
    goes to ``<folder>.2``, ``<folder>.3`` and so on.
    """
    for number in count(1):
        path = folder if number == 1 else f"{folder}.{number}"
        try:
            df.write.mode("errorifexists").options(**CSV_FORMAT).csv(path)
            return path
        except AnalysisException as error:
            if not numbered or error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
