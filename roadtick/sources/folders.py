"""Directory operations and atomic writes on the cluster's file system."""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadtick.session import WRITE_SETTINGS, settings

NOTE_FILENAME = "_note.json"

# Paths committed by this process. Folder.free never deletes anything outside them.
_local_commits: set[str] = set()


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether this folder, or its entry ``name``, exists."""
        return self._files.exists(self._to_path(self.child(name)))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def discard(self) -> None:
        """Delete this folder recursively. Use only on a path that the caller generated and wrote itself."""
        self._files.delete(self._to_path(self.path), True)

    def write_file(self, name: str, content: bytes) -> str:
        """Write a new, small file and return its fully qualified path."""
        stream = self._files.create(self._to_path(self.child(name)), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._files.makeQualified(self._to_path(self.child(name))).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entries matching a glob, skipping hidden folders. Use slashes to match nested entries."""
        escaped_path = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.path)
        statuses = self._files.globStatus(self._to_path(f"{escaped_path}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths as a single "{first,second}" string to avoid one Py4J call per path.
        apache = self.spark._jvm.org.apache
        joined_paths = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        parent = statuses[0].getPath().toString().rsplit("/", pattern.count("/") + 1)[0]
        names = f",{joined_paths[1:-1]}".split(f",{parent}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def note(self, name: str) -> dict:
        """Read the commit metadata of the subfolder ``name``."""
        stream = self._files.open(self._to_path(self.child(f"{name}/{NOTE_FILENAME}")))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def free(self, name: str) -> None:
        """Delete a subfolder, or a path within one, only if this process committed it."""
        if self.child(name.partition("/")[0]) in _local_commits:
            self._files.delete(self._to_path(self.child(name)), True)
            _local_commits.discard(self.child(name))

    def modified(self, name: str) -> int:
        """Return an entry's modification time in epoch milliseconds."""
        return self._files.getFileStatus(
            self._to_path(self.child(name))
        ).getModificationTime()

    def adopt(self, staging_path: str, name: str, modified: int | None = None) -> None:
        """Publish a staged file or folder by renaming it to ``name`` in this folder."""
        if modified is not None:
            self._files.setTimes(self._to_path(staging_path), modified, -1)
        if self.exists(name) or not self._files.rename(
            self._to_path(staging_path), self._to_path(self.child(name))
        ):
            raise OSError(
                f"Could not publish {self.child(name)}; is another job writing to the same folder?"
            )

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new hidden staging path in this folder, and delete anything left there on exit."""
        staging_path = self.child(f"_staging-{uuid.uuid4().hex}")
        try:
            yield staging_path
        finally:
            self._files.delete(self._to_path(staging_path), True)

    def temporary_child(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the application exits."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._to_path(path))
        self._files.deleteOnExit(self._to_path(path))
        return path

    def commit(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        metadata: Mapping | None = None,
    ) -> bool:
        """Write ``df`` to the subfolder ``name``; if it already exists, do nothing and return ``False``.

        The data and ``metadata`` are staged and then renamed into place, so the write is atomic for readers and
        retrying after a failure is idempotent.
        """
        if self.exists(name):
            return False
        with self.staging() as staging_path, settings(df.sparkSession, WRITE_SETTINGS):
            df.write.save(
                staging_path,
                format=file_format,
                partitionBy=list(partition_by),
                **(options or {}),
            )
            if metadata is not None:
                Folder(self.spark, staging_path).write_file(
                    NOTE_FILENAME, json.dumps(metadata).encode()
                )
            self.adopt(staging_path, name)
        _local_commits.add(self.child(name))
        return True
