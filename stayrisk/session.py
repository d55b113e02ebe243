"""Spark session setup, with helpers for shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The JVM does not JIT-compile methods over 8,000 bytes. Wide scoring projections reach that size
# under whole-stage codegen, and then run three to four times slower than without it.
CODEGEN_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Each row of a cached table holds a whole block, so Spark's row limit per Arrow batch lets a Python task
# receive all of its blocks at once, up to 64 MB. Blocks are processed one at a time, so cap batches by size.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("stayrisk").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return apply_tuning((builder.master(master) if master else builder).getOrCreate())


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply the default size limits for generated methods and Arrow batches, and return the session."""
    set_defaults(spark, CODEGEN_LIMIT_SETTINGS | ARROW_BATCH_SETTINGS)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="stayrisk-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. Repeated calls on the same SparkContext are no-ops."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it was imported from an archive that Spark already distributes.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        # Spark serves the archive from the SparkFiles root directory, including to executors that join later.
        archive_path = Path(
            SparkFiles.getRootDirectory(), "archives", f"{package_dir.name}.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        sc.addPyFile(str(archive_path))
        _contexts_with_package.add(sc)
