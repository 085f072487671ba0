"""Read and write web pages as dictionary-compressed WARC files.

Each record is a separate Zstandard frame, which allows random access by offset. A dictionary
trained on the records recovers most of the compression ratio lost by compressing them individually.
"""

import hashlib
import string
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.llm import warc_records
from shelfrank.llm.expressions import text_or_empty
from shelfrank.shipping import ship_package
from shelfrank.sources import files
from shelfrank.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SUFFIX = ".warc.zst"
_HEADER_BYTES = 500
# Dictionary training sample limits: maximum number of records and maximum bytes per payload.
DICTIONARY_SAMPLE_RECORDS = 2_000
DICTIONARY_SAMPLE_BYTES = 32 << 10
_RECORDS_PER_BATCH = 1_000

# Maps the non-standard WARC header fields in these archives to column names.
_CUSTOM_HEADER_COLUMNS = {
    "page-id": "page_id",
    "refers-to-page-id": "refers_to",
    "payload-length": "payload_bytes",
}

_ARCHIVE_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "frame_offset": pa.int64(),
        "frame_bytes": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a
    response record, and the others get revisit records that refer to it and have no body. Each
    archive holds about ``archive_bytes`` before compression. The dictionary is trained on a sample
    of at most ``DICTIONARY_SAMPLE_RECORDS``, and is omitted if there are too few records.

    Archive names and contents are deterministic, and an archive only becomes visible once complete,
    so tasks are idempotent. ``_SUCCESS`` marks the finished directory, which may be on any file
    system supported by both Spark and PyArrow. Returns one row per archive.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort last.
    Duplicate rows each get a record, and large pages are never split or truncated. Other columns
    are ignored, regardless of name. Empty input produces a directory with no archives.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    ship_package(spark)
    file_system, path = files.resolve_hadoop_path(spark, output_dir)
    file_system.mkdirs(path)

    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    digest = sha2("payload", 256).alias("digest")
    size = F.length("payload").alias("size")
    digests = materialize(
        pages.select("page_id", "url", digest, size), "payload-digests"
    )
    total_bytes = digests.agg(F.sum(col("size") + _HEADER_BYTES)).first()[0] or 0

    def assign_archive(digest: Column) -> Column:
        key = coalesce("page_id", xxhash64(digest))
        return pmod(xxhash64(key), lit(1 + total_bytes // archive_bytes)).alias(
            "archive"
        )

    dedup_candidates = digests.where(col("size") >= min_revisit_bytes)
    first = F.min(struct(isnull("page_id").alias("is_last"), "page_id", "url")).alias(
        "first"
    )
    originals = dedup_candidates.groupBy("digest").agg(
        first, count("*").alias("copies")
    )
    originals = materialize(originals.where("copies > 1"), "original-records")
    archive_refs = dedup_candidates.select(
        assign_archive(col("digest")), "digest"
    ).distinct()
    archive_refs = archive_refs.join(originals, "digest").select(
        "archive", "digest", "first.*"
    )

    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    writer = _WarcWriter(
        files.qualify_path(spark, output_dir), f"{date:%Y-%m-%dT%H:%M:%SZ}", level
    )
    sample = list(writer.records(_sample_dictionary_pages(pages), {}))
    dictionary = warc_records.train_dictionary(sample, dictionary_bytes, level)
    writer = replace(writer, dictionary=dictionary)
    write_stats = (
        pages.select("*", assign_archive(digest))
        .groupBy("archive")
        .cogroup(archive_refs.groupBy("archive"))
        .applyInArrow(
            lambda group, refs: writer.write(group, refs),
            from_arrow_schema(_ARCHIVE_SCHEMA),
        )
    )
    archives = materialize(write_stats, "archives")
    files.write_bytes(spark, f"{output_dir}/_SUCCESS", b"")
    return archives


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records in ``input_dir``, with their frame offsets and sizes.

    A response's ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from its payload.
    A revisit has a null ``payload`` and carries the size and digest of the page it ``refers_to``.
    """
    ship_package(spark)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(input_dir)
    )
    named_archives = archives.select(substring_index("path", "/", -1), "content")
    return named_archives.mapInArrow(_read_batches, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload in ``read_warc`` output from the matching response."""
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit)
    payloads = responses.select("payload_digest", "payload")
    return responses.unionByName(
        revisits.drop("payload").join(payloads, "payload_digest", "left")
    )


def _sample_dictionary_pages(pages: DataFrame) -> pa.Table:
    prefix = substring("payload", 1, DICTIONARY_SAMPLE_BYTES).alias("payload")
    hashed = pages.select(
        xxhash64("page_id", "url").alias("draw"), "page_id", "url", prefix
    )
    # Find the hash cutoff first; otherwise every task would send a full sample of payloads.
    lowest_hashes = (
        hashed.select("draw").orderBy("draw").limit(DICTIONARY_SAMPLE_RECORDS)
    )
    sample = hashed.where(
        col("draw") <= lit(lowest_hashes.agg(F.max("draw")).first()[0])
    )
    return sample.orderBy("draw", "payload").limit(DICTIONARY_SAMPLE_RECORDS).toArrow()


@dataclass(frozen=True)
class _WarcWriter:
    """Serializes the pages of one archive as WARC records and writes them to a file."""

    folder: str
    date: str
    level: int
    dictionary: bytes = b""

    def write(self, pages: pa.Table, originals: pa.Table) -> pa.Table:
        name = f"part-{pages['archive'][0].as_py():05d}{_SUFFIX}"
        pages = pages.sort_by(
            [(column, "ascending") for column in ("page_id", "url", "payload")]
        )
        originals_by_digest = {
            row["digest"]: (row["page_id"], row["url"]) for row in originals.to_pylist()
        }
        compressor = warc_records.make_record_compressor(self.dictionary, self.level)

        file_system, output_dir = pyarrow.fs.FileSystem.from_uri(self.folder)
        temp_path = f"{output_dir}/.{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as archive:
            archive.write(warc_records.build_dictionary_frame(self.dictionary))
            for record in self.records(pages, originals_by_digest):
                archive.write(compressor.compress(record))
            n_bytes = archive.tell()
        file_system.move(temp_path, f"{output_dir}/{name}")
        return pa.table([[name], [len(pages)], [n_bytes]], _ARCHIVE_SCHEMA)

    def records(
        self, pages: pa.Table, originals_by_digest: Mapping[str, tuple]
    ) -> Iterator[bytes]:
        """Yield one record per page, given the original's id and URL for each duplicated digest."""
        occurrences = Counter()
        for row in zip(pages["page_id"], pages["url"], pages["payload"], strict=True):
            page_id, url, payload = (value.as_py() for value in row)
            digest = hashlib.sha256(payload).hexdigest()
            record_id = _record_id(
                page_id, url, digest, occurrences[page_id, url, digest]
            )
            occurrences[page_id, url, digest] += 1
            headers = {
                "WARC-Type": "response",
                "WARC-Record-ID": record_id,
                "WARC-Date": self.date,
                "WARC-Target-URI": _percent_encode_url(url),
                "WARC-Payload-Digest": f"sha256:{digest}",
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": page_id,
            }
            original = originals_by_digest.get(digest)
            if (
                original
                and (original_id := _record_id(*original, digest, 0)) != record_id
            ):
                headers |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": original_id,
                    "WARC-Refers-To-Target-URI": _percent_encode_url(original[1]),
                    "WARC-Refers-To-Date": self.date,
                    "Refers-To-Page-ID": original[0],
                    "Payload-Length": len(payload),
                }
            block = warc_records.format_http_response(
                payload, headers["WARC-Type"] == "response"
            )
            yield warc_records.format_record(headers, block)


def _record_id(
    page_id: int | None, url: str | None, digest: str, occurrence: int
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page_id, url, digest, occurrence))).urn}>"


def _percent_encode_url(url: str | None) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in a URL."""
    return quote(url or "about:blank", safe=string.punctuation)


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(*batch.columns, strict=True):
            rows = _read_rows(name.as_py(), memoryview(content.as_buffer()))
            while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)


def _read_rows(archive_name: str, archive: memoryview) -> Iterator[dict]:
    for offset, length, record in warc_records.read_archive(archive):
        headers, block = warc_records.parse_record(record)
        row = {
            column: int(headers[field])
            for field, column in _CUSTOM_HEADER_COLUMNS.items()
            if field in headers
        }
        row |= {
            "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"],
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix(
                "sha256:"
            ),
            "archive": archive_name,
            "frame_offset": offset,
            "frame_bytes": length,
        }
        if row["record_type"] == "response":
            payload = warc_records.extract_http_body(block)
            row["payload_digest"] = hashlib.sha256(payload).hexdigest()
            yield row | {"payload": payload, "payload_bytes": len(payload)}
        elif row["record_type"] == "revisit":
            yield row
