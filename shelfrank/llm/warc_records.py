"""Encode and decode WARC 1.1 records (ISO 28500) and dictionary-compressed ``.warc.zst`` files."""

import logging
import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

logger = logging.getLogger(__name__)

# The dictionary is stored in a leading skippable Zstandard frame. Header: magic number, size.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
# Zstandard trains on 75% of the records and needs at least five training samples.
_MIN_TRAINING_RECORDS = 7


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers, keyed by lowercase name, and its content block."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("Not a whole WARC record")
    return headers, rest[:length]


def format_http_response(payload: bytes, include_body: bool) -> bytes:
    """Build the HTTP response that forms the content block of an HTML page's record."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return header % len(payload) + _BLANK_LINE + (payload if include_body else b"")


def extract_http_body(block: bytes) -> bytes:
    """Return the HTTP body from a response record's content block."""
    return block.partition(_BLANK_LINE)[2]


def train_dictionary(records: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, or return empty bytes given too few records."""
    if len(records) < _MIN_TRAINING_RECORDS:
        logger.warning(
            "Writing without a dictionary: %d records are too few for one", len(records)
        )
        return b""
    return zstandard.train_dictionary(
        max_bytes, list(records), k=256, d=8, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Return an archive's leading dictionary frame, or empty bytes if there is no dictionary."""
    return (
        dictionary
        and _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(dictionary)) + dictionary
    )


def make_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes one frame per record, with size, checksum and dictionary id."""
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=level, dict_data=dict_data, write_checksum=True
    )


def read_archive(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield (frame offset, frame length, record) for each record. Raise on a corrupt archive."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = _FRAME_HEADER.unpack_from(archive, offset)
        if magic >> 4 == DICTIONARY_FRAME_MAGIC >> 4:
            end = offset + _FRAME_HEADER.size + size
            if magic == DICTIONARY_FRAME_MAGIC:
                decompressor = _make_decompressor(bytes(archive[end - size : end]))
        else:
            frame = decompressor.decompressobj()
            parts = []
            end = offset
            while not frame.eof:
                if not (chunk := archive[end : end + _READ_BYTES]):
                    raise ValueError("The archive ends within a record")
                parts.append(frame.decompress(chunk))
                end += len(chunk) - len(frame.unused_data)
            yield offset, end - offset, b"".join(parts)
        offset = end


def _make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
