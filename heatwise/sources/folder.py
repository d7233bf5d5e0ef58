"""Folder operations used by jobs, for any file system that Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# File names that Spark's readers skip, excluding commit markers, checksums and partially copied files.
_HIDDEN_DATA_FILE_PATTERN = re.compile(
    r"_(?!SUCCESS$|started_|committed_).*(?<!\._COPYING_)|\.(?!_).*\.csv", re.IGNORECASE
)


class Folder:
    """A path on HDFS, in an object store or on a shared disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def mark_finished(self) -> None:
        """Create the ``_SUCCESS`` marker, as Spark does after a successful write."""
        self._files.create(self._hadoop_path(self._root, SUCCESS_MARKER)).close()

    def finished_children(self, prefix: str) -> list[str]:
        """Return the sorted names of subfolders that start with ``prefix`` and have a ``_SUCCESS`` marker."""
        markers = self._files.globStatus(
            self._hadoop_path(self._root, f"{prefix}*/{SUCCESS_MARKER}")
        )
        return sorted(
            marker.getPath().getParent().getName() for marker in markers or []
        )

    def hidden_files(self) -> list[str]:
        """List the data files at or directly under this path that Spark skips because of their names."""
        patterns = [self._root, self._hadoop_path(self._root, "[_.]*")]
        statuses = [
            entry
            for pattern in patterns
            for entry in self._files.globStatus(pattern) or []
            if entry.isFile()
        ]
        paths = [entry.getPath() for entry in statuses]
        return sorted(
            path.toString()
            for path in paths
            if _HIDDEN_DATA_FILE_PATTERN.fullmatch(path.getName())
        )

    def copy_in(self, file: str, name: str) -> None:
        """Copy a file from any file system into this folder without deleting the source."""
        source = self._hadoop_path(file)
        target = self._hadoop_path(self._root, name)
        conf = self._files.getConf()
        self._hadoop.FileUtil.copy(
            source.getFileSystem(conf), source, self._files, target, False, conf
        )


class ScratchFolder(Folder):
    """A uniquely named temporary folder under ``parent``, deleted on ``close`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(spark, f"{parent}/heatwise-{purpose}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def close(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
