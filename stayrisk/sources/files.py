"""Path utilities and small-file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import atexit
import json
import re
from contextlib import suppress
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from stayrisk.session import fresh_folder


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory and register it for deletion at process exit."""
    scratch_path = fresh_folder(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_path)

    def cleanup() -> None:
        with suppress(Py4JError, ConnectionError):
            fs.delete(hadoop_path, True)

    atexit.register(cleanup)
    return scratch_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_input_file_sizes(rows: DataFrame, most: int) -> list[int]:
    """Return the size in bytes of each input file of a DataFrame, or an empty list if there are more than ``most``."""
    uris = rows._jdf.inputFiles()
    resolved_paths = (
        _resolve_hadoop_path(rows.sparkSession, unquote(uri))
        for uri in (uris if len(uris) <= most else ())
    )
    return [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    ]


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def folders_holding(
    spark: SparkSession, parent: str, file_name: str, prefix: str = ""
) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``parent`` that contain ``file_name``."""
    escaped_parent = re.sub(r"([*?\[\]{}\\])", r"\\\1", parent)
    fs, pattern = _resolve_hadoop_path(spark, f"{escaped_parent}/{prefix}*/{file_name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first file found at or under the path, skipping hidden and marker files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        name = file_iterator.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file, creating parent directories as needed. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a document to a new JSON file."""
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))
