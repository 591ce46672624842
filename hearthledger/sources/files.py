"""Path utilities for any file system supported by Spark."""

import re

from pyspark.sql import SparkSession


def without_globs(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """Hadoop FileSystem wrapper for path operations that Spark readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def file_names(self) -> list[str]:
        """Return sorted file names (non-recursive), or an empty list if the folder is missing."""
        return self._names(files=True)

    def folder_names(self) -> list[str]:
        """Return sorted names of direct subfolders, or an empty list if the folder is missing."""
        return self._names(files=False)

    def _names(self, files: bool) -> list[str]:
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isFile() == files
        )

    def stamp(self) -> str:
        """Return a fingerprint that changes when the file, or any file under the folder, does."""
        if not self.is_folder():
            status = self._system.getFileStatus(self._path)
            return f"{self.uri()}:{status.getLen()}:{status.getModificationTime()}"
        # A folder's mtime does not reflect changes to nested files, and object stores have none.
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(without_globs(self.path))
        (digest,) = files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{self.uri()}:{digest}"

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Move this path to `target`, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"Cannot create {target.path}: another run may have done so"
            )

    def remove(self) -> None:
        """Recursively delete a file or folder. Use only on paths created by the current run."""
        self._system.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create a temporary folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
