"""Distribution of this package to the executors' Python workers."""

import hashlib
import io
import threading
import zipfile
from functools import cache
from importlib import resources

from pyspark.sql import SparkSession

from shelfrank.sources import files
from shelfrank.sources.scratch import ScratchFolder

_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package, excluding its SQL, to the executors once so they need not install it."""
    archive = _build_archive()
    name = f"{__package__}-{hashlib.sha256(archive).hexdigest()[:12]}.zip"
    with _lock:
        if any(
            added_file.endswith(name) for added_file in spark.sparkContext.listFiles
        ):
            return
        path = f"{ScratchFolder(spark, 'code').path}/{name}"
        files.write_bytes(spark, path, archive)
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))


@cache
def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [(__package__, resources.files(__package__))]
        for prefix, folder in folders:
            for entry in sorted(folder.iterdir(), key=lambda entry: entry.name):
                if entry.is_dir():
                    folders.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py") and "sql" not in entry.name[:-3].split(
                    "_"
                ):
                    archive.writestr(
                        zipfile.ZipInfo(f"{prefix}/{entry.name}"), entry.read_bytes()
                    )
    return buffer.getvalue()
