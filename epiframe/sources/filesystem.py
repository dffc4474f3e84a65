"""File system operations that the DataFrame API lacks, using the Hadoop API to support any storage backend."""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class DataFile:
    """Metadata identifying one version of a file. A rewritten file compares unequal."""

    path: str
    size: int
    modified: int


def join(base_path: str, *parts: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


class FileSystem:
    """Directory listing and marker file I/O using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.isDirectory(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def first_data_file(self, path: str) -> DataFile | None:
        """Return the first file at or under ``path`` that Spark would read, without listing the whole tree."""
        fs, hadoop_path = self._resolve(path)
        status = fs.getFileStatus(hadoop_path)
        if status.isFile():
            return DataFile(path, status.getLen(), status.getModificationTime())
        visible_names = (
            name for name in self.names(path) if not name.startswith(("_", "."))
        )
        return next(
            filter(
                None, (self.first_data_file(join(path, name)) for name in visible_names)
            ),
            None,
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically write a small text file to a path that does not exist yet."""
        fs, hadoop_path = self._resolve(path)
        temp_path = hadoop_path.suffix(".draft")
        stream = fs.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"Could not create {path}")

    def make_temporary_folder(self, parent: str, name: str) -> str:
        """Create a new directory that is deleted when the application exits."""
        temp_dir = join(parent, name)
        fs, hadoop_path = self._resolve(temp_dir)
        if fs.exists(hadoop_path):
            raise FileExistsError(temp_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return temp_dir

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path
