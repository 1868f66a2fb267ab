"""Directory operations using the Hadoop FileSystem API, which supports any path that Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the local disk, HDFS or an object store.

    An instance can only delete the new subdirectories whose paths it allocated itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own: set[str] = set()

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def create(self) -> None:
        if not self.exists():
            self._system.mkdirs(self._root)

    def qualified_path(self) -> str:
        """Return the fully qualified path, which resolves to the same directory in the catalog and in later runs."""
        return self._system.makeQualified(self._root).toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def contains(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self._root, name))

    def names(self) -> list[str]:
        """List the names of direct children. A missing directory returns an empty list; other errors propagate."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as a single string to avoid several Py4J calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._root)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.rpartition("/")[2] for path in listing.split("\n") if path]

    def new_child(self, name: str) -> str:
        """Allocate a subdirectory path for the caller to write to. The path must not already exist."""
        if self.contains(name):
            raise FileExistsError(self.child(name))
        self._own.add(name)
        return self.child(name)

    def new_temporary_child(self, name: str) -> str:
        """Create a subdirectory that is deleted on application exit and return its path."""
        path = self.new_child(name)
        self._system.mkdirs(self._hadoop_path(path))
        self._system.deleteOnExit(self._hadoop_path(path))
        return path

    def move(self, name: str, new_name: str, modified_at: int | None = None) -> None:
        """Rename an entry within the directory without overwriting. ``modified_at`` is in epoch milliseconds."""
        source = self._hadoop_path(self._root, name)
        target = self._hadoop_path(self._root, new_name)
        if self._system.exists(target):
            raise FileExistsError(self.child(new_name))
        if modified_at is not None:
            self._system.setTimes(source, modified_at, -1)
        if "/" in new_name:
            self._system.mkdirs(target.getParent())
        if not self._system.rename(source, target):
            raise OSError(
                f"Could not move {self.child(name)} to {self.child(new_name)}"
            )

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._system.create(self._hadoop_path(self._root, temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove_if_own(self, name: str) -> None:
        if name in self._own:
            self._system.delete(self._hadoop_path(self._root, name), True)
            self._own.remove(name)
