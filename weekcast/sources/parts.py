"""Tables kept in dated parts, whose versions share every part that did not change.

A weekly table that changes in two weeks, or a history that gains one cutoff, is
rewritten there and nowhere else. Each write goes to a folder of its own, and
only then does a short record name the folders that make up the new version. So
a broken write leaves the table as it was, and readers of a version never see
its files change.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.keys import require_valid_keys
from weekcast.session import remove_folder


class PartedTable:
    """A table under ``root`` with one part for each value of the date column ``by``.

    Any number of sessions may read; one writes at a time. ``parts`` maps each
    version to its parts, and each part to the write that holds it.
    """

    def __init__(self, spark: SparkSession, root: str, by: str):
        self.spark, self.root, self.by = spark, root.rstrip("/"), by
        # Versions and parts that this object wrote, the only ones it may remove.
        self._own_versions: set[int] = set()
        self._own_parts: set[tuple[dt.date, str]] = set()
        self.parts: dict[int, dict[dt.date, str]] = {}
        try:
            records = spark.read.schema("part date, write string, version int").parquet(f"{self.root}/versions").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            records = []
        for record in records:  # one for each part of each version
            held = self.parts.setdefault(record["version"], {})
            if record["part"] is not None:
                held[record["part"]] = record["write"]

    @property
    def version(self) -> int:
        """The newest version, 0 before the first."""
        return max(self.parts, default=0)

    def write(self, rows: DataFrame, replaced: Iterable[dt.date] = (), keys: list[str] | None = None) -> int:
        """Add a version in which ``rows`` take the place of the parts they belong to.

        Parts in ``replaced`` that have no rows any more are left out. NULLs or
        repeats in ``keys`` refuse the write. Returns the new version.
        """
        version = self.version + 1
        write = f"{version}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/data/write={write}"
        rows.write.partitionBy(self.by).parquet(folder)
        new = self.spark.read.schema(rows.schema).parquet(folder)
        if keys:
            require_valid_keys(new, keys, self.root)
        touched = {row[0] for row in new.select(self.by).distinct().collect()}
        if None in touched:
            raise ValueError(f"{self.root}: rows without {self.by}")
        parts = {part: held for part, held in self.parts.get(self.version, {}).items() if part not in set(replaced)}
        parts |= dict.fromkeys(touched, write)
        record = self.spark.createDataFrame([*parts.items()] or [(None, None)], "part date, write string").coalesce(1)
        record.write.parquet(f"{self.root}/versions/version={version}")
        self.parts[version] = parts
        self._own_versions.add(version)
        self._own_parts |= {(part, write) for part in touched}
        return version

    def read(self, version: int | None = None, parts: Iterable[dt.date] | None = None) -> DataFrame | None:
        """The rows of a version (the newest), or of some of its parts; None where there are none."""
        held = self.parts.get(self.version if version is None else version, {})
        wanted = held if parts is None else [part for part in parts if part in held]
        folders = [f"{self.root}/data/write={held[part]}/{self.by}={part.isoformat()}" for part in sorted(wanted)]
        if not folders:
            return None
        rows = self.spark.read.option("basePath", f"{self.root}/data").parquet(*folders).drop("write")
        return rows.withColumn(self.by, F.col(self.by).cast("date"))

    def rewritten(self, version: int) -> set[dt.date]:
        """The parts that a version does not share with the one before."""
        return {part for part, write in self.parts[version].items() if write.startswith(f"{version}-")}

    def keep_latest(self, versions: int) -> None:
        """Delete all but the latest versions, with the parts that only they used.

        Only what this object wrote is deleted. What other sessions wrote stays
        for the owner of the folder to remove; ``parts`` tells what is in use.
        """
        for version in sorted(self.parts)[:-versions]:
            if version not in self._own_versions:
                continue
            remove_folder(self.spark, f"{self.root}/versions/version={version}")  # first, so that no record names missing files
            old = self.parts.pop(version).items()
            used = {item for parts in self.parts.values() for item in parts.items()}
            for part, write in self._own_parts & old - used:
                remove_folder(self.spark, f"{self.root}/data/write={write}/{self.by}={part.isoformat()}")
