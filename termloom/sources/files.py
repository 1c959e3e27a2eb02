"""Small-file I/O and folder listings on any file system Spark can access. Only this module calls the Hadoop API."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Data folders created by this application. No others are ever deleted.
_OWN_FOLDERS: set[str] = set()


class Folder:
    """A folder on a Hadoop-compatible file system. Its methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute(self, name: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._new_path(self / name)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self / name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._new_path(self / name))
        )

    def size(self, name: str) -> int:
        """Return the size of a file or subfolder in bytes."""
        return self._fs.getContentSummary(self._new_path(self / name)).getLength()

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        if not self.exists(name):
            self._fs.mkdirs(self._new_path(self / name))

    def make_temporary(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"job-{uuid.uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._new_path(self / name))
        return self / name

    def new_data_folder(self) -> str:
        """Register and return a unique subfolder name for the caller to write to."""
        name = f"data/{uuid.uuid4().hex}"
        _OWN_FOLDERS.add(self / name)
        return name

    def remove_own(self, name: str) -> bool:
        """Delete a folder registered by ``new_data_folder``, or a subfolder of one. Otherwise, return False."""
        is_owned = (
            self / name in _OWN_FOLDERS
            or self / name.rpartition("/")[0] in _OWN_FOLDERS
        )
        return (
            is_owned
            and ".." not in name
            and self._fs.delete(self._new_path(self / name), True)
        )

    def modified_at(self, name: str) -> float:
        """Return the modification time in seconds since the epoch."""
        return (
            self._fs.getFileStatus(self._new_path(self / name)).getModificationTime()
            / 1000
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the target already exists."""
        temp_path = self._new_path(self / f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(name) and self._fs.rename(
            temp_path, self._new_path(self / name)
        )


def input_file_sizes(df: DataFrame, most: int) -> list[int] | None:
    """Return the sizes of a DataFrame's input files, or None if there are more than ``most`` files."""
    # The public inputFiles() would fetch the names one by one, however many there are.
    files = df._jdf.inputFiles()
    if len(files) > most:
        return None
    path_parts = (unquote(file).rpartition("/") for file in files)
    return [
        Folder(df.sparkSession, folder).size(name) for folder, _, name in path_parts
    ]
