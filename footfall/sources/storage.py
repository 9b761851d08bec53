"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import bisect
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A file or directory on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._store = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._store.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> "StoragePath":
        """The parent directory."""
        return StoragePath(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self.exists() and self._store.getFileStatus(self._path).isFile()

    def contains(self, other: "StoragePath") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other}/".startswith(str(self).rstrip("/") + "/")

    def names(self) -> list[str]:
        """List the names of this directory's direct children; empty if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._store.listStatus(self._path)
        ]

    def matches(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a glob such as ``*/part-*``."""
        prefix = re.sub(r"([][*?{}\\])", r"\\\1", str(self))
        statuses = self._store.globStatus(
            StoragePath(self._spark, f"{prefix}/{pattern}")._path
        )
        return [status.getPath().toString() for status in statuses or ()]

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        return self._store.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def move_to(self, path: str) -> "StoragePath":
        """Move this file or directory to ``path`` and return the destination.

        The destination must be on the same file system and must not already exist.
        """
        target = StoragePath(self._spark, path)
        if target.exists() or not self._store.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")
        return target

    def read_text(self) -> str:
        """Read the entire file as UTF-8. Intended for small files."""
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, overwriting any existing content."""
        stream = self._store.create(self._path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with ``text``. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        StoragePath(self._spark, temp_path.toString()).write_text(text)
        if self.exists() or not self._store.rename(temp_path, self._path):
            self._store.delete(temp_path, False)
            raise FileExistsError(str(self))


class ManagedFolders:
    """Allocates unique directories under a parent and is solely responsible for deleting them."""

    def __init__(self, parent: StoragePath):
        self._parent = parent
        self._made: dict[str, StoragePath] = {}

    def new(self, prefix: str) -> str:
        """Allocate and return a unique directory path."""
        folder = self._parent / f"{prefix}-{uuid.uuid4().hex}"
        self._made[str(folder)] = folder
        return str(folder)

    def keep_only(self, retained_paths: set[str]) -> None:
        """Delete the directories allocated by this instance that are not in ``retained_paths``."""
        for path in set(self._made) - retained_paths:
            folder = self._made.pop(path)
            folder._store.delete(folder._path, True)

    def remove_within(self, path: StoragePath) -> None:
        """Delete ``path``. Raises unless it is within a directory allocated by this instance."""
        if not any(folder.contains(path) for folder in self._made.values()):
            raise ValueError(f"{path} lies in no folder that this run made")
        path._store.delete(path._path, True)


def reads_from(df: DataFrame, path: StoragePath) -> bool:
    """Return whether any input file of ``df`` is at or under ``path``."""
    if not path.exists():
        return False
    # Keep the file names in the JVM and use binary search so that only a few are fetched.
    gateway = df.sparkSession.sparkContext._gateway
    input_files = df._jdf.inputFiles()
    sorted_files = gateway.new_array(gateway.jvm.Object, len(input_files))
    gateway.jvm.System.arraycopy(input_files, 0, sorted_files, 0, len(input_files))
    gateway.jvm.java.util.Arrays.sort(sorted_files)

    def lower_bound(uri: str) -> str:
        index = bisect.bisect_left(sorted_files, uri)
        return sorted_files[index] if index < len(sorted_files) else ""

    # A URI without a host can have either one slash or three after the scheme.
    short_uri = path._path.toUri().toString().rstrip("/").replace(":///", ":/", 1)
    variants = {short_uri, re.sub("^([^/]*):/(?!/)", r"\1:///", short_uri)}
    return any(
        lower_bound(uri) == uri or lower_bound(f"{uri}/").startswith(f"{uri}/")
        for uri in variants
    )
