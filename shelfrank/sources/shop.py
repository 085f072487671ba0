"""Access to a shop's data folder as schema-validated DataFrames."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from shelfrank.columns import DAY, HOUR, ROW_ID, SIDE, SIDES, TEST, TRAIN
from shelfrank.functions.hashing import parquet_row_id
from shelfrank.operators.joins import union_by_name
from shelfrank.session import run_concurrently, create_local_dataframe
from shelfrank.sources import files, schemas
from shelfrank.sources.schemas import DatasetLayout, SchemaError, Table

logger = logging.getLogger(__name__)

SESSION_TABLES = {TRAIN: schemas.TRAIN_SESSIONS, TEST: schemas.TEST_SESSIONS}


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing from the data folder."""


class Shop:
    """The tables in ``folder``, each loaded and validated on first access.

    A missing log is treated as empty. A log that exists but cannot be read raises an error, since
    skipping it would silently train a worse model. ``logs_before`` filters the logs to rows before
    that date, dropping null timestamps. With ``may_lack_times``, a session table without the time
    column gets null timestamps instead of failing validation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: DatasetLayout | None = None,
        logs_before: date | str | None = None,
        may_lack_times: bool = False,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.layout = layout or self._detect_layout()
        self._logs_before = logs_before
        self._may_lack_times = may_lack_times
        self._undated: set[str] = set()
        self._opened: dict[str, DataFrame] = {}
        self._has_rows: dict[str, bool] = {}

    def path(self, table: Table) -> str:
        """Return the path to the table's Parquet data."""
        return f"{self.folder}/{self.layout.path_of(table)}"

    def holds(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table, conformed to its expected schema."""
        source = self.layout.source_of(table)
        if source.name not in self._opened:
            self._opened[source.name] = self._cut_off(source, self._open(source))
        return self._opened[source.name]

    def open(self, tables: Iterable[Table]) -> None:
        """Open tables concurrently, so that invalid input fails a job before any expensive work."""
        unopened = [
            table for table in self._sources(tables) if table.name not in self._opened
        ]
        run_concurrently(self.spark, [partial(self.read, table) for table in unopened])

    def with_rows(self, logs: Sequence[Table]) -> list[Table]:
        """Return the non-empty ``logs``, warning once for each missing or empty one."""
        unchecked = [
            log for log in self._sources(logs) if log.name not in self._has_rows
        ]
        run_concurrently(self.spark, [partial(self._probe, log) for log in unchecked])
        return [log for log in logs if self._has_rows[self.layout.source_of(log).name]]

    def impressions(
        self, splits: Sequence[str] = SIDES, with_row_id: bool = False
    ) -> DataFrame:
        """Union the session tables, with the split in ``side``. Test rows have null labels."""
        self.open(SESSION_TABLES[split] for split in splits)

        def read_split(split: str) -> DataFrame:
            df = self.read(SESSION_TABLES[split])
            row_id = {ROW_ID: parquet_row_id(df)} if with_row_id else {}
            return df.withColumns({SIDE: lit(split), **row_id})

        return union_by_name(map(read_split, splits))

    def version_of(self, tables: Sequence[Table]) -> str:
        """Fingerprint these required tables from file metadata, without reading file contents."""
        self.open(tables)
        paths = list(map(self.path, tables))
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return str(files_df.agg(digest).first()[0])

    def has_times(self, table: Table) -> bool:
        """Return whether a session table's source data includes the time column."""
        self.read(table)
        return table.name not in self._undated

    def _sources(self, tables: Iterable[Table]) -> list[Table]:
        return list(
            {
                source.name: source for source in map(self.layout.source_of, tables)
            }.values()
        )

    def _probe(self, log: Table) -> None:
        self._has_rows[log.name] = not self.read(log).isEmpty()
        if not self._has_rows[log.name]:
            logger.warning("Skipping log %s, which is missing or empty", log.name)

    def _open(self, table: Table) -> DataFrame:
        if self.holds(table):
            try:
                return table.conform(
                    self._dated(table, self.spark.read.parquet(self.path(table)))
                )
            except AnalysisException as error:
                has_no_files = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
                if not has_no_files:
                    raise
        if table.required:
            raise MissingTableError(
                f"Required table {table.name} is missing: {self.path(table)}"
            )
        logger.warning("Log %s is absent: %s", table.name, self.path(table))
        return create_local_dataframe(self.spark, [], table.ddl)

    def _dated(self, table: Table, df: DataFrame) -> DataFrame:
        if (
            self._may_lack_times
            and table in SESSION_TABLES.values()
            and HOUR not in df.columns
        ):
            logger.warning(
                "Table %s has no %s, so all its rows are undated", table.name, HOUR
            )
            self._undated.add(table.name)
            return df.withColumn(HOUR, lit(None))
        return df

    def _cut_off(self, table: Table, df: DataFrame) -> DataFrame:
        if table.required or self._logs_before is None:
            return df
        ts_col = next((name for name in (DAY, HOUR) if name in df.columns), None)
        if ts_col is None:
            raise SchemaError(
                f"Log {table.name} has no {DAY} or {HOUR} to cut it off by"
            )
        return df.filter(
            col(ts_col) < lit(str(self._logs_before)).cast(table.columns[ts_col])
        )

    def _detect_layout(self) -> DatasetLayout:
        metadata_path = (
            f"{self.folder}/{schemas.NESTED.path_of(schemas.CONTENT_METADATA)}"
        )
        return (
            schemas.NESTED if files.exists(self.spark, metadata_path) else schemas.FLAT
        )
