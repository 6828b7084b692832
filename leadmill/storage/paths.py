"""Lightweight file operations on any filesystem supported by the session's Hadoop configuration."""

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on shared storage. Intended for markers and reports only; data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self, depth: int = 1) -> list[str]:
        """List the relative paths `depth` levels below this folder. Returns an empty list if this is not a folder."""
        if not self._files.isDirectory(self._path):
            return []
        names = [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]
        return (
            names
            if depth == 1
            else [
                f"{name}/{rest}"
                for name in names
                for rest in (self / name).names(depth - 1)
            ]
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file; it must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to_new(self, target: "SharedPath") -> bool:
        """Rename this file to `target` unless the target exists, and return whether the rename succeeded."""
        return not target.exists() and self._files.rename(self._path, target._path)

    def stamp(self) -> str:
        """Return a fingerprint that changes when a data file at or under this path is added, removed or replaced."""
        if not self.exists():
            return "missing"
        if self.is_file():
            status = self._files.getFileStatus(self._path)
            return f"{status.getLen()} bytes at {status.getModificationTime()}"
        files = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.uri)
        )
        count, digest = files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{count} files with digest {digest}"

    def discard(self) -> None:
        """Delete this folder immediately. Use only for scratch folders created by the application."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Delete this folder on application exit. Use only for scratch folders created by the application."""
        self._files.deleteOnExit(self._path)
