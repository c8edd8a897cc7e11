"""Small-file operations using the Hadoop FileSystem API, so any path Spark can write to is supported."""

import json
import uuid
from collections.abc import Callable
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, for Python code running on executors."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


class Folder:
    """A folder on any file system that the session is configured for. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified path, which resolves to the same folder on every node."""
        return self._system.makeQualified(self._root).toString()

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        return [entry.getPath().getName() for entry in self._entries()]

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._root).getLength()

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> bool:
        """Atomically create a JSON file. Return False if it already exists."""
        if self.exists(name):
            return False
        temp_path = self._child(f".{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        return not self.exists(name) and self._system.rename(
            temp_path, self._child(name)
        )

    def create_once(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a hidden temporary path, then rename it to ``name``. No-op if ``name`` exists."""
        if not self.exists(name):
            temp_path = self._child(f".{uuid.uuid4().hex}.pending")
            write_fn(temp_path.toString())
            if not self._system.rename(temp_path, self._child(name)):
                raise OSError(f"could not create {name} in {self.location}")

    def delete(self, name: str) -> None:
        self._system.delete(self._child(name), True)

    def _child(self, name: str):
        return self._as_path(self._root, name)

    def _entries(self):
        return (
            self._system.listStatus(self._root)
            if self._system.exists(self._root)
            else []
        )
