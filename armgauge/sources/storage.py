"""Hadoop FileSystem operations that Spark's readers and writers don't expose."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._path = self._new_path(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the path of the entry `name`."""
        return f"{self.location}/{name}"

    def contains(self, name: str) -> bool:
        """Return whether the entry `name` exists."""
        return self._files.exists(self._new_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size_of(self, name: str) -> int:
        """Return the total size of an entry in bytes."""
        return self._files.getContentSummary(
            self._new_path(self.child(name))
        ).getLength()

    def move_entry(self, name: str, new_name: str) -> None:
        """Move an entry within this folder. The destination must not exist."""
        self._move(self.child(name), self.child(new_name))

    def copy_file(self, source: str, name: str) -> None:
        """Copy a small file on the same file system to `name`, overwriting any existing file."""
        copy_args = (
            self._files,
            self._new_path(source),
            self._files,
            self._new_path(self.child(name)),
        )
        self._hadoop.FileUtil.copy(*copy_args, False, True, self._files.getConf())

    def write_file(self, name: str, content: bytes) -> str:
        """Create or overwrite a small file and return its fully qualified path."""
        path = self._new_path(self.child(name))
        stream = self._files.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._files.makeQualified(path).toString()

    def _move(self, source: str, target: str) -> None:
        target_path = self._new_path(target)
        if self._files.exists(target_path):
            raise FileExistsError(target)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._new_path(source), target_path):
            raise OSError(f"cannot move {source} to {target}")


class OwnedFolder(Folder):
    """A folder created by the current run. A run may only delete folders that it created."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self._files.exists(self._path):
            raise FileExistsError(self.location)
        self._files.mkdirs(self._path)

    def move_to(self, location: str) -> None:
        """Rename the folder, atomically if the file system supports it."""
        self._move(self.location, location)
        self.location, self._path = location, self._new_path(location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit."""
        self._files.deleteOnExit(self._path)
