"""Parquet tables that are replaced as a whole in one step.

A new version is written to a folder of its own beside the table.  Spark puts its success mark there last, and from then on
readers find the new version; until then, or if the writing stops, they find the old one whole.  Old
versions stay for readers that have begun with them; a folder is only removed by the object that wrote it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from contrail.session import file_system

_DONE = "_SUCCESS"


def _versions(spark: SparkSession, path: str, mark: str = "") -> list[str]:
    """Folders of the replacements of the table at `path`, oldest first; with `mark`, of those that hold this file."""
    hadoop, files = file_system(spark, path)
    found = files.globStatus(hadoop(f"{path}.v*{mark and '/' + mark}")) or []
    names = [(s.getPath().getParent() if mark else s.getPath()).getName() for s in found]
    return [f"{path.rsplit('/', 1)[0]}/{name}" for name in sorted(names)]


def current_path(spark: SparkSession, path: str) -> str:
    """Where the newest complete version of the table at `path` lies: at `path` itself until it is first replaced."""
    return [path, *_versions(spark, path, _DONE)][-1]


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write `rows` as the new version of the table at `path`, and return its folder.  One writer at a time is assumed."""
    last = [f"{path}.v{0:08d}", *_versions(rows.sparkSession, path)][-1]
    new = f"{path}.v{int(last[-8:]) + 1:08d}"
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").partitionBy(*partition_by).parquet(new)
    return new


@dataclass
class CurrentTable:
    """A small table with one current row per key, whose versions lie beside `path`."""

    spark: SparkSession
    path: str
    written: list[str] = field(default_factory=list)

    def read(self) -> DataFrame | None:
        """The current rows, None before the first write."""
        path = current_path(self.spark, self.path)
        return None if path == self.path else self.spark.read.parquet(path)

    def replace(self, rows: DataFrame) -> None:
        """Let `rows`, which may be computed from the current ones, take their place.

        Of the versions that this object wrote, the one before stays for readers; older ones are removed.
        """
        self.written.append(replace_table(rows, self.path))
        while len(self.written) > 2:
            hadoop, files = file_system(self.spark, self.path)
            files.delete(hadoop(self.written.pop(0)), True)
