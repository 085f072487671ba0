"""A Parquet table with exactly-once upserts."""

import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.types import StructType

from shelfrank.operators.joins import union_by_name
from shelfrank.session import create_local_dataframe
from shelfrank.sources.versions import Version, VersionStore

logger = logging.getLogger(__name__)

# Recency column for merge functions: 0 in the newest version, 1 in the previous one, and so on.
AGE = "_age"

PARTS_PER_MERGE = 10

Merge = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table in ``folder``, where ``merge`` reduces the rows to one per key.

    An upsert writes only the delivered keys, so its cost does not grow with the table. To keep
    reads cheap, every 10th upsert compacts the last 10 deliveries, every 100th the last 100, and
    so on.

    Each write atomically commits a new version. The version name records how many deliveries it
    spans and which delivery it adds.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str, merge: Merge
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._versions = VersionStore(spark, folder)

    def upsert(self, rows: DataFrame, delivery: str) -> bool:
        """Upsert ``rows`` (one per key), or return False if ``delivery`` was already applied."""
        versions = self._versions.written()
        if any(version.name.partition("-")[2] == delivery for version in versions):
            logger.info("Delivery %s is already in %s", delivery, self._versions.folder)
            return False
        span = self._span(len(versions) + 1)
        merged_df = self._merged(
            [rows, *map(self._rows_of, self._parts(versions, span - 1))]
        )
        self._versions.add(merged_df, f"{span}-{delivery}")
        return True

    def read(self) -> DataFrame:
        """Read the table as of its latest committed upsert; empty if there is none."""
        if versions := self._versions.complete():
            return self._merged(
                list(map(self._rows_of, self._parts(versions, len(versions))))
            )
        return create_local_dataframe(self._spark, [], self._schema)

    def superseded(self) -> list[str]:
        """List the folders superseded by compaction, whose data files a retention job can expire.

        Their ``_SUCCESS`` markers must be kept, as they record which deliveries were merged.
        """
        versions = self._versions.complete()
        live_versions = set(self._parts(versions, len(versions)))
        return [version.path for version in versions if version not in live_versions]

    def _span(self, upsert_number: int) -> int:
        """Return how many deliveries the given upsert compacts, including its own."""
        span = 1
        while upsert_number % (span * PARTS_PER_MERGE) == 0:
            span *= PARTS_PER_MERGE
        return span

    def _parts(
        self, versions: Sequence[Version], n_deliveries: int
    ) -> Iterator[Version]:
        """Yield the versions that cover the latest ``n_deliveries`` deliveries, newest first."""
        n_covered = 0
        while n_covered < n_deliveries:
            version = versions[-1 - n_covered]
            n_covered += int(version.name.partition("-")[0])
            if n_covered > n_deliveries:
                raise ValueError(
                    f"{self._versions.folder} was written with another merge policy"
                )
            yield version

    def _rows_of(self, version: Version) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(version.path)

    def _merged(self, dfs_newest_first: Sequence[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) == 1:
            return dfs_newest_first[0]
        dfs_with_age = (
            df.withColumn(AGE, lit(age)) for age, df in enumerate(dfs_newest_first)
        )
        return self._merge(union_by_name(dfs_with_age))


def keep_latest(keys: Sequence[str]) -> Merge:
    """Return a merge function that keeps the most recently delivered row for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = struct(*[name for name in rows.columns if name not in (*keys, AGE)])
        return (
            rows.groupBy(*keys)
            .agg(min_by(values, AGE).alias("_row"))
            .select(*keys, "_row.*")
        )

    return merge
