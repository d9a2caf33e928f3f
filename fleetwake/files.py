"""File and folder operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File version string, built from the size and the modification time in epoch milliseconds.
VERSION_FORMAT = "%d bytes at %d"

_MAX_CONCURRENT_CALLS = 16


def literal_path(path: str) -> str:
    """Escape a path so that Spark readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parallel_map[Item, Result](
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, to hide remote file system latency."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return [
            future.result() for future in [pool.submit(func, item) for item in items]
        ]


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._fs.makeQualified(hadoop_path).toString().removesuffix("/")

    def path(self, name: str = "") -> str:
        return f"{self.uri}/{name}" if name else self.uri

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._handle(name))

    def is_folder(self, name: str = "") -> bool:
        return self._fs.isDirectory(self._handle(name))

    def require(self) -> Folder:
        """Return this folder, or raise if it does not exist, so that a mistyped target is never created."""
        if not self.is_folder():
            raise FileNotFoundError(f"folder does not exist: {self.uri}")
        return self

    def create(self, name: str = "") -> str:
        self._fs.mkdirs(self._handle(name))
        return self.path(name)

    def names(self, name: str = "") -> list[str]:
        """List a folder's entries in sorted order, skipping hidden ones as Spark readers do."""
        if not self.is_folder(name):
            return []
        return self._visible(self._fs.listStatus(self._handle(name)), depth=1)

    def entries(self, folders: Iterable[str]) -> list[str]:
        """List the non-hidden entries of several folders as ``<folder>/<entry>``."""
        listings = parallel_map(
            lambda folder: [f"{folder}/{name}" for name in self.names(folder)], folders
        )
        return [entry for listing in listings for entry in listing]

    def nested_names(self, name: str) -> list[str]:
        """List the non-hidden entries of all immediate subfolders as sorted ``<folder>/<entry>`` paths."""
        return self._visible(
            self._fs.globStatus(self._new_path(f"{literal_path(self.path(name))}/*/*")),
            depth=2,
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the recursive size of a folder."""
        return self._fs.getContentSummary(self._handle(name)).getLength()

    def version(self, name: str) -> str:
        """Return a version string that changes whenever the file or the folder's listing changes."""
        status = self._fs.getFileStatus(self._handle(name))
        return VERSION_FORMAT % (status.getLen(), status.getModificationTime())

    def read_bytes(self, name: str, limit: int | None = None) -> bytes:
        stream = self._fs.open(self._handle(name))
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, raising if it already exists."""
        stream = self._fs.create(self._handle(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move(self, source: str, destination: str) -> None:
        """Rename an entry within this folder, raising if the destination exists."""
        destination_path = self._handle(destination)
        if self._fs.exists(destination_path):
            raise FileExistsError(self.path(destination))
        if not self._fs.rename(self._handle(source), destination_path):
            raise OSError(
                f"could not move {self.path(source)} to {self.path(destination)}"
            )

    def move_all(self, moves: Iterable[tuple[str, str]], done_ok: bool = False) -> None:
        """Rename entries in parallel. With ``done_ok``, ignore moves that another process has already completed."""

        def move_entry(source: str, destination: str) -> None:
            try:
                self.move(source, destination)
            except (OSError, Py4JJavaError):
                if not done_ok or self.exists(source) or not self.exists(destination):
                    raise

        parallel_map(lambda pair: move_entry(*pair), moves)

    def _visible(self, statuses: JavaObject, depth: int) -> list[str]:
        # Fetch all paths from the JVM as one string; a Py4J call per entry would be slow for large folders.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        entries = (
            path.split("/")[-depth:] for path in joined_paths.split("\0") if path
        )
        return [
            "/".join(parts)
            for parts in sorted(entries)
            if not any(part.startswith(("_", ".")) for part in parts)
        ]

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    def _handle(self, name: str) -> JavaObject:
        return self._new_path(self.path(name))


class WorkFolder(Folder):
    """A uniquely named staging folder created by this run. The library never deletes any other kind of path."""

    def __init__(self, parent: Folder, subdir: str = "_staging") -> None:
        self.name = f"{subdir}/{uuid.uuid4().hex}"
        super().__init__(parent.spark, parent.create(self.name))

    def remove(self) -> None:
        self._fs.delete(self._handle(""), True)
