"""Directory listing and small text file I/O on any file system Spark is configured to use."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. ``path`` is its fully qualified URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(hadoop_path).toString()

    def _locate(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        statuses = self._system.listStatus(self._locate(subdir))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` if it already exists.

        On HDFS and local file systems with hard links, only one concurrent writer succeeds.
        Object stores do not provide this guarantee.
        """
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.path.startswith("file:") and _try_hard_link(
            temp_path.toUri().getPath(), self._locate(name).toUri().getPath()
        ):
            self._system.delete(temp_path, False)
        elif self.exists(name) or not self._system.rename(
            temp_path, self._locate(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


def _try_hard_link(source_path: str, link_path: str) -> bool:
    """Try to hard-link a local file and return whether it succeeded. Unlike a rename, this never overwrites a file."""
    try:
        os.link(source_path, link_path)
    except OSError:
        return False
    return True
