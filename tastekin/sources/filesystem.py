"""Directory operations on any Hadoop-compatible file system accessible to Spark."""

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a Hadoop path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_temporary = False

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """List the names of direct children, or return an empty list for a missing directory."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        ]

    def rename(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise FileExistsError(f"cannot publish {self.path} as {target.path}")

    def create_temporary(self) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self._is_temporary = True

    def discard(self) -> None:
        """Delete a temporary directory now. Only the instance that created it may do so."""
        if not self._is_temporary:
            raise PermissionError(f"{self.path} was not created as a temporary folder")
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
        self._is_temporary = False
