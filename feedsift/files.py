"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def all_names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(path)
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
        return [
            name
            for name in self.all_names(directory)
            if not name.startswith(("_", "."))
        ]

    def descend(self, root: str, depth: int) -> list[str]:
        """List relative paths exactly ``depth`` levels below ``root``; 0 gives the empty path."""
        paths = [""] if self.exists(root) else []
        for _ in range(depth):
            paths = [
                join(path, name)
                for path in paths
                for name in self.names(join(root, path))
            ]
        return paths

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = join(path.rpartition("/")[0], f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def remove_own(self, path: str) -> None:
        """Recursively delete a path. Use only on paths the caller created earlier in this run."""
        self._system.delete(self._path(path), True)


def join(*parts: str) -> str:
    """Join path parts with slashes, skipping empty ones."""
    return "/".join(part.rstrip("/") for part in parts if part)
