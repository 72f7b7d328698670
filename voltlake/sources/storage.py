"""Directory and small-file operations on any Hadoop-compatible file system."""

import json
import uuid
from functools import cache
from typing import Any

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession


@cache
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    """Look up a Java class. Cached to avoid hundreds of JVM round trips per micro-batch."""
    return getattr(jvm, name)


class Location:
    """A file or directory, identified by URI and accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str, base: "Location | None" = None):
        """Reuse the file system client of ``base``, if given, to avoid a slow lookup."""
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = self._hadoop("Path")(self.uri)
        if base:
            self._settings = base._settings
            self._files = base._files
        else:
            self._settings = spark._jsparkSession.sessionState().newHadoopConf()
            self._files = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}", self)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has_files(self) -> bool:
        """Return whether this location contains any files, searching recursively."""
        return self.exists() and self._files.listFiles(self._path, True).hasNext()

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        left, right = (
            f"{loc._files.makeQualified(loc._path).toString()}/"
            for loc in (self, other)
        )
        return left.startswith(right) or right.startswith(left)

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> dict[str, float]:
        """Map the name of each directory entry to its modification time in epoch seconds."""
        if not self.exists():
            return {}
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._files.listStatus(self._path)
        }

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target`` without overwriting existing files.

        Object stores move directories file by file, so this also resumes an interrupted move.
        """
        if not target.exists():
            self._files.mkdirs(target._path.getParent())
            if not self._files.rename(self._path, target._path):
                raise OSError(f"could not move {self.uri} to {target.uri}")
        elif not self.is_file():
            for name in self.children():
                (self / name).move_to(target / name)

    def touch(self) -> None:
        """Write an empty file, overwriting any existing one and updating its modification time."""
        self._files.create(self._path, True).close()

    def read_json(self) -> Any:
        """Return the parsed JSON document, or None if the file does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write JSON to a temporary file and rename it, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(
            self._files.makeQualified(temp_path),
            self._files.makeQualified(self._path),
            options,
        )

    def _hadoop(self, name: str) -> JavaClass:
        return _get_java_class(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


class ManagedLocation(Location):
    """A uniquely named location owned by this process. The library only deletes these locations."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this location when the Spark application exits. The path must already exist."""
        self._files.deleteOnExit(self._path)
