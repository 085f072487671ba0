"""Versioned Parquet directories with atomic commits."""

from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import files


class Version(NamedTuple):
    """The name and path of a committed version."""

    name: str
    path: str


class VersionStore:
    """Single-writer store of immutable versions in numbered subdirectories of ``folder``.

    A version is committed once Spark writes its success marker. Directories left by interrupted
    writes are ignored, so consistency requires no renames or cleanup.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._complete: list[Version] | None = None
        self._last_number = 0

    def complete(self) -> list[Version]:
        """Refresh the directory listing and return the committed versions, oldest first."""
        cached = set(self._complete or ())
        entries = self._entries()
        candidates = (
            Version(name, self._path(number, name)) for number, name in entries
        )
        self._complete = [
            v
            for v in candidates
            if v in cached or files.is_complete(self.spark, v.path)
        ]
        self._last_number = max((number for number, _ in entries), default=0)
        return list(self._complete)

    def written(self) -> list[Version]:
        """Return the committed versions, from cache if possible. Only safe for the single writer."""
        return self.complete() if self._complete is None else list(self._complete)

    def add(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as the latest version."""
        previous_versions, self._complete = self.written(), None
        self._last_number += 1
        path = self._path(self._last_number, name)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        self._complete = [*previous_versions, Version(name, path)]

    def _entries(self) -> list[tuple[int, str]]:
        parts = (
            entry.partition("-") for entry in files.list_names(self.spark, self.folder)
        )
        return sorted(
            (int(number), unquote(name))
            for number, _, name in parts
            if number.isdigit()
        )

    def _path(self, number: int, name: str) -> str:
        return f"{self.folder}/{number:08d}-{quote(name, safe='')}"
