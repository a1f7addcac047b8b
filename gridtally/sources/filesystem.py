"""Hadoop file system operations that PySpark does not expose."""

from __future__ import annotations

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "*?[]{}\\"


class FileSystem:
    """Wraps the Hadoop file system for a location, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        # Spark treats a path as a literal on write but as a glob on read, which may match others.
        if set(location) & set(_GLOB_CHARACTERS):
            raise ValueError(
                f"{location} would be read as a pattern; avoid {_GLOB_CHARACTERS}"
            )
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._hadoop.exists(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a directory, failing if the target already exists."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def glob(self, base_dir: str, pattern: str) -> list[str]:
        """Return the paths that match the glob pattern, relative to ``base_dir``."""
        statuses = self._hadoop.globStatus(self._path(f"{base_dir}/{pattern}"))
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch the paths from the JVM as one string, since thousands of Py4J calls take seconds.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        depth = pattern.count("/") + 1
        return [
            "/".join(path.split("/")[-depth:]) for path in listing.split("\0") if path
        ]


def require_new_path(spark: SparkSession, output_path: str) -> None:
    """Fail fast if the output path exists, rather than when a long job finally writes to it."""
    if FileSystem(spark, output_path).exists(output_path):
        raise FileExistsError(f"{output_path} already exists")
