"""Directory utilities for any file system Spark is configured with, plus shared scratch space.

Nothing in this module overwrites data, and it only deletes scratch directories created within a block. New
content is staged under a hidden name and renamed into place, so the file system must support atomic
renames, as it must for streaming checkpoints.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A directory is complete once it is published or its writer returns, so no _SUCCESS marker is needed.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_scratch_dirs: ContextVar[list[StoragePath]] = ContextVar("temporary")


class StoragePath:
    """A path on HDFS, an object store or a local disk. `directory / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._locate(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._locate(self / name))

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def is_local(self) -> bool:
        return self._files.getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._root).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def __iter__(self) -> Iterator[str]:
        """Yield child names that Spark does not treat as hidden. A missing directory yields nothing."""
        for child in self._files.listStatus(self._root) if self.exists() else ():
            name = child.getPath().getName()
            if "=" in name or not name.startswith(("_", ".")):
                yield name

    def staging_path(self) -> str:
        """Return a unique hidden path in this directory, which readers ignore."""
        return self / f"_staged-{uuid.uuid4().hex}"

    def publish(self, staging_path: str, name: str) -> None:
        """Atomically rename `staging_path` to the child `name`."""
        if not self.exists():
            self.create()
        if name in self or not self._files.rename(
            self._locate(staging_path), self._locate(self / name)
        ):
            raise FileExistsError(
                f"could not publish {self / name}: is a second writer running?"
            )

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a staging path to write to, and publish it as `name` if the block succeeds."""
        staging_path = self.staging_path()
        yield staging_path
        self.publish(staging_path, name)

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of a child."""
        return self._files.makeQualified(self._locate(self / name)).toString()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a new small file."""
        with self.publishing(name) as staging_path:
            stream = self._files.create(self._locate(staging_path), False)
            try:
                stream.write(content)
            finally:
                stream.close()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._locate(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()


class VersionedJsonStore:
    """Versioned storage for a small JSON value, such as a table definition or a high-water mark."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = StoragePath(spark, path)

    def latest(self) -> Any:
        """Return the latest value, or None if nothing has been written."""
        latest_file = max(self._folder, default=None)
        return latest_file and json.loads(self._folder.read_text(latest_file))

    def append(self, value: Any) -> None:
        """Write `value` as a new version."""
        version = int(max(self._folder, default="-1").removesuffix(".json")) + 1
        self._folder.write_text(f"{version:010d}.json", json.dumps(value))


def write_and_count(rows: DataFrame, **options: Any) -> int:
    """Run `rows.write.save(**options)` and return the row count without an extra scan."""
    observation = Observation()
    rows.observe(observation, F.expr("count(*) AS rows")).write.save(**options)
    return observation.get["rows"]


def write_rows(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    mode: Literal["error", "append"] = "error",
) -> int:
    """Write `rows` to a directory, which by default must not exist, and return the row count.

    Each task writes one file per output partition it has rows for. With many partitions, such as daily ones,
    repartition by range first: this limits the file count and still splits large partitions across tasks.
    """
    write_options = {"format": file_format, "partitionBy": list(partition_by) or None}
    return write_and_count(
        rows, path=path, mode=mode, **write_options, **NO_SUCCESS_MARKER_OPTIONS
    )


def create_scratch_dir(spark: SparkSession) -> StoragePath:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary directory.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="millrace-")
        spark.sparkContext.setCheckpointDir(root)
    scratch_dir = StoragePath(spark, f"{root.rstrip('/')}/millrace-{uuid.uuid4().hex}")
    _scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the directories this thread created with `create_scratch_dir` inside the block."""
    created_dirs: list[StoragePath] = []
    token = _scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for scratch_dir in created_dirs:
            scratch_dir._files.delete(scratch_dir._root, True)
