"""File operations that complement Spark's readers and writers, for any Hadoop-compatible file system."""

from functools import partial

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._class = partial(getattr, spark._jvm)
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Fetch all paths as a single string; one JVM call per entry would be slow for tables with many versions.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._hadoop.listStatus(self._path(directory))
        )
        listing = self._class("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def signature(self, path: str) -> list[int]:
        """Return file count, size and modification time for change detection, or ``[]`` if the path is missing."""
        if not self.exists(path):
            return []
        summary = self._hadoop.getContentSummary(self._path(path))
        status = self._hadoop.getFileStatus(self._path(path))
        return [
            summary.getFileCount(),
            summary.getLength(),
            status.getModificationTime(),
        ]

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def remove_folder(self, directory: str) -> None:
        """Delete a directory recursively. Use only for scratch directories created by the current job."""
        self._hadoop.delete(self._path(directory), True)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = f"{path}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
