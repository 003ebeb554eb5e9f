"""A minimal wrapper around the Hadoop FileSystem API that works on any file system Spark can access."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system, as opposed to HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def address(self) -> str:
        """Resolve the path as Spark does, for use by other libraries: an absolute path if mounted, else a full URI."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if self.is_mounted() else uri.toASCIIString()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def file_sizes(self) -> Iterator[int]:
        """Yield the size in bytes of each file at or below this location, listing files lazily."""
        files = self._system.listFiles(self._path, True)
        while files.hasNext():
            yield files.next().getLen()

    def set_modified(self, epoch_millis: int) -> None:
        self._system.setTimes(self._path, epoch_millis, -1)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename_to(self, target: "Location") -> None:
        """Rename the directory to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
