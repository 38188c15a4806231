"""Write files in formats Spark does not support from tasks to a directory shared by all executors.

Files are content-addressed, so a retried task writes either the same file or a separate one, never mixed output.
Only files listed in the manifest are valid. The manifest is a Parquet table that Spark commits after all tasks finish.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from missionlake.runtime.files import Location


class SharedFolder:
    """A directory on a mounted file system, HDFS, S3, GCS or Azure that tasks access through Arrow."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._uri = Location(spark, path).uri

    def create(self, spark: SparkSession) -> None:
        """Create the directory, or raise ``FileExistsError`` if an earlier job has already committed to it."""
        folder = Location(spark, self._uri)
        if (folder / "manifest").exists():
            raise FileExistsError(f"{self._uri} was written by another job")
        folder.create()

    def commit(self, manifest_df: DataFrame) -> None:
        """Run the job that writes the files and commit its manifest. Safe to retry in place after a failure."""
        folder = Location(manifest_df.sparkSession, self._uri)
        with folder.temporary_child("_pending") as staging_dir:
            manifest_df.write.parquet(staging_dir.path)
            staging_dir.move_to(folder / "manifest")

    def manifest(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self._uri}/manifest")

    def write(self, name_template: str, chunks: Sequence[bytes | memoryview]) -> str:
        """Write a file atomically and return its name: ``name_template`` with the content hash in place of ``{}``."""
        digest = hashlib.sha256()
        fs, temp_path = self._resolved(f"_{uuid4().hex}.draft")
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                digest.update(chunk)
                stream.write(chunk)
        name = name_template.format(digest.hexdigest()[:24])
        fs.move(temp_path, self._resolved(name)[1])
        return name

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, path = self._resolved(name)
        return fs.open_input_file(path)

    def _resolved(self, name: str) -> tuple[FileSystem, str]:
        scheme, _, path = f"{self._uri}/{name}".partition(":")
        if scheme == "file":
            return LocalFileSystem(), path
        return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
