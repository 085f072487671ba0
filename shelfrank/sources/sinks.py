"""Writers for job results. Each result has its own named folder, which a rerun overwrites."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import files
from shelfrank.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)


class JobOutput:
    """A job's output folder. Defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the output path for the result called ``name``."""
        return f"{self.folder}/{name}"

    def write_table(self, name: str, df: DataFrame, **options: str | int) -> DataFrame:
        """Write ``df`` as Parquet with the given writer ``options`` and read it back."""
        df.write.mode("overwrite").options(**options).parquet(self._replaceable(name))
        logger.info("Wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(
        self, name: str, df: DataFrame, single_file: bool = False
    ) -> DataFrame:
        """Write ``df`` as CSV files, each with a header, and read it back.

        Use ``single_file`` for small results that must be delivered as one file.
        """
        csv_options = {"header": True, "escape": '"'}
        output_df = df.repartition(1) if single_file else df
        output_df.write.mode("overwrite").options(**csv_options).csv(
            self._replaceable(name)
        )
        logger.info("Wrote %s", self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .options(**csv_options)
            .csv(self.path(name))
        )

    def _replaceable(self, name: str) -> str:
        """Return the result's path, raising if it contains anything but Spark output files."""
        names = files.list_names(self.spark, self.path(name))
        if unknown := [
            entry for entry in names if not entry.startswith(("part-", "_", "."))
        ]:
            raise FileExistsError(
                f"Will not replace {self.path(name)}, which holds {unknown[0]}"
            )
        return self.path(name)
