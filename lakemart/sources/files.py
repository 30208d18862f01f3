"""List folders and atomically publish small files on any Hadoop-compatible file system."""

import re
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

_EMPTY_NAME_PLACEHOLDER = "%"


def encode_folder_name(name: str) -> str:
    """Encode a name as a single safe path segment that Spark won't treat as hidden."""
    escaped = quote(name, safe="") or _EMPTY_NAME_PLACEHOLDER
    return f"%{ord(escaped[0]):02X}{escaped[1:]}" if escaped[0] in "._" else escaped


def name_of_folder(folder: str) -> str:
    """Decode a folder name produced by `encode_folder_name`."""
    return "" if folder == _EMPTY_NAME_PLACEHOLDER else unquote(folder)


class Folder:
    """A folder on a Hadoop file system. It exposes no overwrite or delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The absolute path including its scheme, as it appears in Spark's file paths."""
        return self._system.makeQualified(self._root).toString().rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or `[]` if the folder is missing."""
        if not self._system.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def paths_like(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as `*/*.csv`."""
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        matches = (
            self._system.globStatus(self._new_path(f"{escaped_root}/{pattern}")) or ()
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        )

    def file_stamp(self, name: str) -> tuple[int, int] | None:
        """Return the size and modification time of a file, or None for a folder."""
        status = self._system.getFileStatus(self._child(name))
        return (
            (status.getLen(), status.getModificationTime()) if status.isFile() else None
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to its final name, which must not exist yet."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} already exists")
        if not self._system.rename(self._child(temp_name), self._child(name)):
            raise OSError(f"Could not publish {self.path}/{name}")
