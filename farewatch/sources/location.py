"""Lightweight file operations using the same Hadoop file system and credentials as Spark."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder, given as a path or URI on any file system configured for the cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self.path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self.file_system = self.path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, without percent-encoding."""
        return self.file_system.makeQualified(self.path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self.file_system.getContentSummary(self.path).getLength()

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.path)

    def rename(self, destination: str) -> None:
        """Rename the file or folder within the same file system. Fails if the destination exists."""
        target = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(destination))
        self.file_system.mkdirs(target.getParent())
        if self.file_system.exists(target) or not self.file_system.rename(
            self.path, target
        ):
            raise OSError(f"Cannot rename {self.qualified()} to {destination}")

    def names(self) -> list[str]:
        """Return the sorted entry names in a metadata folder, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.file_system.listStatus(self.path)
        )
        # Fetch the whole listing as one '{path,path}' string to avoid three JVM calls per entry.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return (
            sorted(
                f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
            )
            if len(paths)
            else []
        )

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self.file_system.create(self.path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read(self) -> str:
        """Read a small file as text."""
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
