"""Helpers for reading file streams and running streaming queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.sources.keyed_table import KeyedTable
from shelfrank.sources.schemas import Table

FILES_PER_BATCH = 1_000
_POLL_SECONDS = 1

# By default Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, input_dir: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files under ``input_dir`` with the schema of ``table``, oldest first."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(table.ddl).parquet(str(input_dir), recursiveFileLookup=True)


def run(writer: DataStreamWriter, output_dir: str, every: str | None) -> None:
    """Process all available data or, given the trigger interval ``every``, run until stopped."""
    run_chained_streams({f"{output_dir}/checkpoint": lambda: writer}, every)


def run_chained_streams(
    writers: Mapping[str, Callable[[], DataStreamWriter]], every: str | None
) -> None:
    """Run a chain of streams, keyed by checkpoint path, each reading the previous one's output.

    By default they process the available data sequentially. With the trigger interval ``every``,
    they run concurrently until any of them terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for checkpoint, build_writer in writers.items():
            queries.append(
                build_writer().trigger(**trigger).start(checkpointLocation=checkpoint)
            )
            if not every:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def upsert_batches(
    stream_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Return a writer that transforms and upserts each micro-batch. Replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(transform(batch_df), batch_name(batch_id)):
            # Force evaluation: Spark only commits a batch's state when its rows are computed.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def batch_name(batch_id: int) -> str:
    """Return the name a micro-batch is stored under. A batch replayed on restart keeps its ID."""
    return f"batch{batch_id}"
