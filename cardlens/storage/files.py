"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the absolute local path for use without Hadoop, or None if the scheme is not `file`."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    def create_folder(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"{self.path} could not be created.")

    def move_to(self, target: "Location") -> None:
        """Move the file or directory within the same file system. Raise OSError if the target already exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"{self.path} could not be moved to {target.path}.")

    def delete(self) -> None:
        self._system.delete(self._path, True)
