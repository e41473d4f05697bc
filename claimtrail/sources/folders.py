"""Path operations using the Hadoop FileSystem API, to support any storage that Spark can read."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on the file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, as the catalog stores it."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds, by the file system's clock."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """List entry names non-recursively. Returns an empty list if the path doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Read the file at this path as UTF-8 text. Intended for small files."""
        with closing(self._files.open(self._path)) as file:
            return self._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path, True)) as file:
            file.write(text.encode())

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
