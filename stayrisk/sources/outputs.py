"""Atomic publishing of versioned outputs.

An output is a directory of numbered versions. A writer writes a new version's data first and its commit
marker last; readers use the latest committed version. A rerun therefore replaces an output without
deleting anything, and a job that fails midway leaves the previous version current.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayrisk.sources import files

PUBLISHED_MARKER = "_PUBLISHED"
DOCUMENT_FILENAME = "document.json"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def list_versions(
    spark: SparkSession, output: str, number: int | None = None
) -> dict[int, str]:
    """Map committed version numbers to their directories, oldest first, optionally filtered to version ``number``."""
    dir_names = files.folders_holding(
        spark, output, PUBLISHED_MARKER, "" if number is None else f"{number:010d}-"
    )
    return {int(name.split("-")[0]): f"{output}/{name}" for name in dir_names}


def is_published(spark: SparkSession, output: str, number: int | None = None) -> bool:
    """Return whether the output has a committed version, optionally checking only version ``number``."""
    return bool(list_versions(spark, output, number))


def get_latest_version_path(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest committed version."""
    versions = list_versions(spark, output)
    if not versions:
        raise FileNotFoundError(f"Nothing is published at {output}")
    return versions[max(versions)]


@contextmanager
def new_version(
    spark: SparkSession, output: str, number: int | None = None
) -> Iterator[str]:
    """Yield the directory for a new version, and commit it if the block exits without an error."""
    if number is None:
        number = max(list_versions(spark, output), default=0) + 1
    version_dir = f"{output}/{number:010d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    files.write_bytes(spark, f"{version_dir}/{PUBLISHED_MARKER}", b"")


def publish_table(df: DataFrame, output: str) -> DataFrame:
    """Publish a DataFrame as Parquet and read it back with the same schema."""
    with new_version(df.sparkSession, output) as version_dir:
        df.write.parquet(version_dir)
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def read_table(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest version of a published table."""
    return spark.read.parquet(get_latest_version_path(spark, output))


def publish_report(df: DataFrame, output: str) -> DataFrame:
    """Publish a DataFrame as CSV with a header and read it back with the same schema."""
    with new_version(df.sparkSession, output) as version_dir:
        df.write.options(**_CSV_OPTIONS).csv(version_dir)
    return read_report(df.sparkSession, output, df.schema)


def read_report(
    spark: SparkSession, output: str, schema: StructType | str
) -> DataFrame:
    """Read the latest version of a published CSV report."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(get_latest_version_path(spark, output))
    )


def publish_document(spark: SparkSession, document: Any, output: str) -> None:
    """Publish a small JSON document."""
    with new_version(spark, output) as version_dir:
        files.write_json(spark, f"{version_dir}/{DOCUMENT_FILENAME}", document)


def read_document(spark: SparkSession, output: str) -> Any:
    """Read the latest version of a published JSON document."""
    return files.read_json(
        spark, f"{get_latest_version_path(spark, output)}/{DOCUMENT_FILENAME}"
    )
