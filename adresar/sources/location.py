"""Path operations on any file system configured for the Spark session."""

from pyspark.sql import SparkSession


class Location:
    """A fully qualified file or folder path, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or [] if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last entry by name that matches a glob in this folder, or None."""
        sorted_matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return (
            Location(self.spark, sorted_matches[-1].getPath().toString())
            if sorted_matches
            else None
        )

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file by writing and renaming a staging file."""
        staging_file = Location(self.spark, f"{self.uri}.draft")
        stream = self._files.create(staging_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not already exist."""
        if self._files.exists(target._path):
            raise FileExistsError(target.uri)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")
