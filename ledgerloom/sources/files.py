"""Basic file operations for any file system that Spark supports."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Directories and files created by this application, which it may therefore delete.
_own_paths: set[str] = set()


class HadoopFiles:
    """File system access through the session's Hadoop configuration: local, HDFS or object storage."""

    def __init__(self, spark: SparkSession):
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = spark._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, chunks: Iterable[str]) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            for chunk in chunks:
                stream.write(bytearray(chunk.encode()))
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a text file. Fails if it already exists."""
        temp_path = f"{path}.draft"
        self.write_text(temp_path, [text])
        self.publish(temp_path, path)
        _own_paths.add(path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a completed file or directory to its final path. Fails if that path already exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        if not fs.rename(self._path(temp_path), hadoop_path):
            raise OSError(f"Could not publish {path}")

    def make_folder(self, directory: str) -> None:
        """Create a directory if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted on application exit, and return its path."""
        directory = self.make_new_folder(parent, prefix)
        fs, hadoop_path = self._locate(directory)
        fs.deleteOnExit(hadoop_path)
        return directory

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named directory that is deleted when the context exits."""
        directory = self.make_new_folder(parent, prefix)
        try:
            yield directory
        finally:
            self.remove_own(directory)

    def make_new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory and return its path."""
        directory = f"{parent}/{prefix}-{uuid4().hex}"
        self.make_folder(directory)
        _own_paths.add(directory)
        return directory

    def remove_own(self, path: str) -> None:
        """Delete `path` only if this application created it or its parent via `publish_text` or `make_new_folder`."""
        if path in _own_paths or path.rpartition("/")[0] in _own_paths:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            _own_paths.discard(path)
