"""Several tables published together, as versions that readers switch to in one step.

A version is a folder with all its tables.  Readers see it once an empty file of its
name exists in ``published``, and no longer once one exists in ``withdrawn``.  Making
an empty file is a single step in every file store, so wherever a run stops, readers
have the version before or the new one, whole.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Versions:
    """The versions kept in the folder ``root``, which is shared storage on a cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _names(self, pattern: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(file.getPath().getName() for file in found or [])

    def _mark(self, state: str, name: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{state}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(path)

    def _current(self) -> str | None:
        return max(set(self._names("published/*")) - set(self._names("withdrawn/*")), default=None)

    def current(self) -> int | None:
        """The number of the version that readers see; None before the first."""
        name = self._current()
        return int(name.split("-")[0]) if name else None

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Write all tables, then let readers see them; the number of the new version."""
        number = max((int(name.split("-")[0]) for name in self._names("published/*")), default=0) + 1
        name = f"{number:08d}-{uuid4().hex}"
        for table, rows in tables.items():
            rows.write.parquet(f"{self.root}/versions/{name}/{table}")
        self._mark("published", name)
        return number

    def withdraw(self, number: int) -> None:
        """Give readers the version before ``number``; its tables stay readable by number."""
        self._mark("withdrawn", self._name(number))

    def _name(self, number: int) -> str:
        names = self._names(f"published/{number:08d}-*")
        if not names:
            raise ValueError(f"no version {number} in {self.root}")
        return names[-1]

    def read(self, number: int | None = None) -> dict[str, DataFrame]:
        """The tables of a version, by default of the one that readers see; none before the first."""
        name = self._current() if number is None else self._name(number)
        if name is None:
            return {}
        return {table: self.spark.read.parquet(f"{self.root}/versions/{name}/{table}") for table in self._names(f"versions/{name}/*")}
