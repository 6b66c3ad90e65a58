"""File system operations not provided by Spark's readers and writers."""

from pyspark.sql import SparkSession


class Location:
    """A path on the Hadoop file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_temporary = False

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location outside Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def data_file_count(self) -> int:
        """Count the folder's entries, excluding those Spark treats as hidden."""
        return len(self._files.globStatus(self._new_path(self._path, "[^_.]*")) or [])

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the folder's entries that match a glob pattern."""
        matches = self._files.globStatus(self._new_path(self._path, pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._unchecked_files().open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a small file, overwriting any existing content."""
        stream = self._unchecked_files().create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self._is_temporary = True

    def remove_temporary_folder(self) -> None:
        """Delete the temporary folder immediately. It must have been created by this instance."""
        if not self._is_temporary:
            raise PermissionError(
                f"{self._path.toString()} is not a temporary folder of this run"
            )
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
        self._is_temporary = False

    def _unchecked_files(self):
        """Bypass checksums for local files, since a crash between the data and .crc writes leaves them out of sync."""
        return (
            self._files.getRawFileSystem()
            if self._files.getUri().getScheme() == "file"
            else self._files
        )
