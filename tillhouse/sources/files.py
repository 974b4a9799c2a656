"""File operations built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import get_java_class
from pyspark.sql import DataFrame, SparkSession


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``. Only deletes directories it created."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark._jvm
        self._path = self._hadoop("Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def qualify(self, path: str) -> str:
        """Return ``path`` as an absolute path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def entries(self, directory: str) -> list[FileEntry]:
        """List non-hidden entries sorted by name. Return an empty list for a missing directory."""
        if not self.exists(directory):
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        paths = self._hadoop("FileUtil").stat2Paths(
            self._fs.listStatus(self._path(directory))
        )
        path_iter = getattr(
            self._jvm, "org.apache.commons.collections4.iterators.ArrayIterator"
        )(paths)
        listing = getattr(self._jvm, "org.apache.commons.lang3.StringUtils").join(
            path_iter, "\0\0"
        )
        names = sorted(
            path.rpartition("/")[2] for path in listing.split("\0\0") if path
        )
        return [
            FileEntry(name, f"{directory}/{name}")
            for name in names
            if not is_hidden(name)
        ]

    def make_folder(self, directory: str) -> None:
        if not self._fs.mkdirs(self._path(directory)):
            raise OSError(f"could not create {directory}")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` and return its path."""
        directory = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(directory)
        self._made.add(directory)
        return directory

    def discard(self, directory: str) -> None:
        """Delete ``directory`` if :meth:`new_folder` created it. Any other path is ignored."""
        if directory in self._made:
            self._made.discard(directory)
            self._fs.delete(self._path(directory), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file to ``target``, which may be on another file system."""
        conf = self._fs.getConf()
        target = self._path(target)
        self._hadoop("FileUtil").copy(
            self._fs,
            self._path(source),
            target.getFileSystem(conf),
            target,
            False,
            conf,
        )

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, path: str, content: bytes) -> None:
        """Atomically create a small file. Never overwrites an existing one."""
        with self._drafted(path, self.move) as stream:
            stream.write(content)

    def write_lines(self, path: str, sorted_df: DataFrame) -> None:
        """Write a sorted single-column DataFrame as one text file, overwriting any existing file.

        Executors sort and write the part files, so only the final concatenation is serial. It uses
        the file system's native concat where supported and a buffered stream copy otherwise.
        """
        with self.workspace(self._parent(path)) as temp_dir:
            sorted_df.write.text(f"{temp_dir}/parts", lineSep="\n")
            part_files = sorted(
                self.entries(f"{temp_dir}/parts"), key=lambda part: len(part.name)
            )
            parts = [
                self._path(part.path) for part in part_files if self.size(part.path)
            ]
            if len(parts) > 1 and self._fs.getScheme() == "hdfs":
                self._fs.concat(parts[0], self._array(self._path, parts[1:]))
                self._replace(parts[0].toString(), path)
                return
            with self._drafted(path, self._replace) as target:
                for part in parts:
                    with closing(self._fs.open(part)) as source:
                        source.transferTo(target)

    @contextmanager
    def workspace(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory under ``parent``, hidden from readers and deleted on exit."""
        temp_dir = self.new_folder(parent, "_work")
        try:
            yield temp_dir
        finally:
            self.discard(temp_dir)

    def lasting_workspace(self, parent: str, prefix: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        temp_dir = self.new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def _drafted(self, path: str, commit_fn):
        """Yield a stream to a temporary file, then publish it to ``path`` with ``commit_fn``."""
        # Skip the local checksum file, which would make the file unreadable after a manual edit.
        adds_checksums = get_java_class(self._hadoop("ChecksumFileSystem")).isInstance(
            self._fs
        )
        raw_fs = self._fs.getRawFileSystem() if adds_checksums else self._fs
        with self.workspace(self._parent(path)) as temp_dir:
            with closing(
                raw_fs.create(self._path(f"{temp_dir}/draft"), False)
            ) as stream:
                yield stream
            commit_fn(f"{temp_dir}/draft", path)

    def _replace(self, source: str, target: str) -> None:
        if self.is_folder(target):
            raise IsADirectoryError(target)
        source = self._path(self.qualify(source))
        target = self._path(self.qualify(target))
        # A local rename overwrites its target. Other file systems need the OVERWRITE option.
        if not self._fs.rename(source, target):
            rename_enum = self._hadoop("Options$Rename")
            context = self._hadoop("FileContext").getFileContext(
                target.toUri(), self._fs.getConf()
            )
            context.rename(
                source, target, self._array(rename_enum, [rename_enum.OVERWRITE])
            )

    def _parent(self, path: str) -> str:
        return self._path(self.qualify(path)).getParent().toString()

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _array(self, java_class, items: list):
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array


def is_hidden(name: str) -> bool:
    """Return whether Spark's file readers skip files with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
