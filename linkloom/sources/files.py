"""Directory and small-file operations on any Hadoop-compatible file system (local, HDFS, ...)."""

from uuid import uuid4

from pyspark.sql import SparkSession

from linkloom.errors import MissingInputError, SettingsError

# Empty marker file that schedulers use to detect a complete Hadoop output directory.
_SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A path resolved with the session's Hadoop configuration, the same way Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def sibling(self, name: str) -> "Location":
        """Return the location of `name` in the same parent directory."""
        return Location(self._spark, self._path.getParent().toString()) / name

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def shares_file_system(self, other: "Location") -> bool:
        """Return whether both locations are on the same file system, as a rename requires."""
        return self._fs.getUri().equals(other._fs.getUri())

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        prefix_length = len(str(self)) + 1
        matches = self._fs.globStatus((self / pattern)._path) or []
        return sorted(match.getPath().toString()[prefix_length:] for match in matches)

    def size(self) -> int:
        """Return the file size in bytes, or 0 if the file does not exist."""
        return self._fs.getFileStatus(self._path).getLen() if self.exists() else 0

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Fails if the target already exists."""
        parent = target._path.getParent()
        if not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        if target.exists() or not self._fs.rename(self._path, target._path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"cannot move {self} to {target}")

    def publish_as(self, target: "Location") -> None:
        """Write `_SUCCESS` to this directory, creating it if needed, and rename it to `target`."""
        (self / _SUCCESS_MARKER).write_text("")
        self.move_to(target)

    def staging_folder(self) -> "OwnFolder":
        """Create a hidden sibling staging directory that can be renamed to this location."""
        return OwnFolder(self._spark, str(self.sibling(f"_staging-{uuid4().hex}")))


class OwnFolder(Location):
    """A directory created and owned by this instance. No other location type supports deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)


def require_inputs(spark: SparkSession, *patterns: str) -> None:
    """Raise `MissingInputError` if any input path or glob pattern has no matches."""
    for pattern in patterns:
        if not Location(spark, pattern).matches_anything():
            raise MissingInputError(f"no input at {pattern}")


def require_new_folders(spark: SparkSession, *output_dirs: str) -> None:
    """Raise `SettingsError` if any output directory already exists or overlaps another."""
    locations = [Location(spark, output_dir) for output_dir in output_dirs]
    for location in locations:
        if location.exists():
            raise SettingsError(f"output folder exists already: {location}")
        if sum(f"{other}/".startswith(f"{location}/") for other in locations) > 1:
            raise SettingsError(f"output folders overlap at {location}")
