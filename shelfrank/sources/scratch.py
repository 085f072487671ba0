"""Intermediate tables in the cluster's shared folder.

Jobs truncate lineage by writing Parquet under ``spark.checkpoint.dir``. Losing an executor then
costs only a re-read, and downstream steps get column pruning and accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import is_local
from shelfrank.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(sc.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="shelfrank-")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/shelfrank/{purpose}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary folder, deleted when the application exits or ``remove`` is called."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = new_scratch_path(spark, purpose)
        self._file_system, self._made = files.resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def store(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Write ``rows`` to this folder with the given writer ``options`` and read them back."""
        table_path = f"{self.path}/rows"
        rows.write.options(**options).partitionBy(*partition_by).parquet(table_path)
        return rows.sparkSession.read.schema(rows.schema).parquet(table_path)

    def remove(self) -> None:
        """Delete the folder. DataFrames backed by it can no longer be read."""
        self._file_system.cancelDeleteOnExit(self._made)
        self._file_system.delete(self._made, True)


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Checkpoint ``rows`` to Parquet, kept until the application or ``short_lived`` block exits."""
    scratch = ScratchFolder(rows.sparkSession, purpose)
    if cleanup := _cleanup.get():
        cleanup.callback(scratch.remove)
    return scratch.store(rows, partition_by, **options)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete tables materialized in this block on exit, so streaming jobs do not leak storage."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield
