"""Helpers for small control files on any file system that Spark is configured to use."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API using Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        entries = (
            self._fs.listStatus(self._hadoop_path(self.path)) if self.has("") else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self) -> dict[str, list[int]]:
        """Recursively list the files Spark would read as ``{path: [size, modification time]}``."""
        file_stats = {}
        pending_folders = [self._hadoop_path(self.path)]
        while pending_folders:
            for entry in self._fs.listStatus(pending_folders.pop()):
                path = entry.getPath().toString()
                if path.rpartition("/")[2].startswith(("_", ".")):
                    continue
                if entry.isDirectory():
                    pending_folders.append(entry.getPath())
                else:
                    file_stats[path] = [entry.getLen(), entry.getModificationTime()]
        return file_stats

    def read(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a hidden temp file; fail if it already exists."""
        temp_path = self._hadoop_path(
            self._child(name).getParent(), f".{uuid4().hex}.tmp"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named temporary folder. Cleanup only ever deletes the folder it created."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._made)
        self._fs.delete(self._made, True)
