"""Spark session creation for the CLI, and job setup helpers for caller-provided sessions."""

from __future__ import annotations

import io
import tempfile
from collections.abc import Mapping
from pathlib import Path
from threading import RLock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from missionlake.runtime.files import Location

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this type has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One load generates more classes than the default cache size of 100, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state can grow to one row per launch, which the default state store would hold on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_setup_lock = RLock()
_application_folders: dict[tuple[str, str], str] = {}
_shipped_app_ids: set[str] = set()


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one. Resources and the master are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("missionlake").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_application_folder(spark: SparkSession) -> Location:
    """The application's own folder below ``spark.checkpoint.dir``, removed when the application ends.

    Only a local session may leave that setting out: all its tasks run on one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = f"file:{tempfile.gettempdir()}"
    key = (sc.applicationId, checkpoint_dir)
    with _setup_lock:
        if key not in _application_folders:
            _application_folders[key] = (
                Location(spark, checkpoint_dir).session_child("missionlake").path
            )
    return Location(spark, _application_folders[key])


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that it need not be installed there. Call before creating a UDF."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_path = Path(__file__).parents[1]
        # If the package is not a directory, it was imported from an archive already shipped by ``--py-files``.
        if package_path.is_dir():
            buffer = io.BytesIO()
            with ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for module in package_path.rglob("*.py"):
                    archive.write(module, module.relative_to(package_path.parent))
            target = get_application_folder(spark) / f"{package_path.name}-modules.zip"
            target.create_bytes(buffer.getvalue())
            sc.addPyFile(target.uri)
        _shipped_app_ids.add(sc.applicationId)
