"""Direct file I/O from Spark tasks, on any file system that PyArrow supports (local, HDFS, S3, GCS, Azure).

Use this for formats that Spark has no writer for. A task writes to a hidden temporary file and renames it on
completion, so failed or duplicate task attempts never expose a partial file.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from castgauge.sources.storage import qualify_path, list_paths


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return a directory's fully qualified path for use in tasks. Raise `FileExistsError` if it isn't empty."""
    if list_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} isn't empty; name a new folder")
    return qualify_path(spark, folder)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop path to a PyArrow file system and path. Special characters are literal, not percent-encoded."""
    uri = urlsplit(path)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), (
            "/" + path.removeprefix("file:").lstrip("/") if uri.scheme else path
        )
    root = f"{uri.scheme}://{uri.netloc}"
    file_system, base_path = fs.FileSystem.from_uri(
        root.replace("s3a://", "s3://") + "/"
    )
    return file_system, base_path.rstrip("/") + path.removeprefix(root)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, file_path = _resolve_filesystem(path)
    return file_system.open_input_file(file_path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, and move the file to `folder/name` if the block succeeds."""
    file_system, dir_path = _resolve_filesystem(folder)
    file_system.create_dir(dir_path)
    temp_path = f"{dir_path}/.{name}.{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{dir_path}/{name}")
