"""Directory listings and small marker files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a regular file rather than a directory."""
        return self.exists() and self._fs.getFileStatus(self._location).isFile()

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry at the relative path ``name``."""
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        entries = self._fs.globStatus(self._entry(pattern)) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create an empty marker file at the relative path ``name`` if it does not exist."""
        self._fs.createNewFile(self._entry(name))

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. The file must not already exist."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def make_temporary_child(self) -> str:
        """Create a randomly named subdirectory that is deleted when the application exits."""
        temp_dir = self._entry(f"tallyworks-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)
