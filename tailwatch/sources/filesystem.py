"""Lightweight metadata operations using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Methods never delete or overwrite files."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_class(self.root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the full path of an entry under the root."""
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the fully qualified root URI, so other libraries use the same file system."""
        return (
            self._fs.makeQualified(self._path_class(self.root)).toUri().toASCIIString()
        )

    def matching_folders(self) -> list[str]:
        """Expand the root as a glob pattern and return the URIs of the matching folders."""
        statuses = self._fs.globStatus(self._path_class(self.root)) or []
        return [
            status.getPath().toUri().toASCIIString()
            for status in statuses
            if status.isDirectory()
        ]

    def is_file(self) -> bool:
        """Return whether the root is a single file."""
        return self._fs.isFile(self._path_class(self.root))

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry (the root by default) exists."""
        return self._fs.exists(self._entry(name))

    def create(self) -> None:
        """Create the root folder and any missing parents."""
        self._fs.mkdirs(self._path_class(self.root))

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        ]

    def last_name_in(self, name: str) -> str | None:
        """Return a subfolder's last name in sort order, without fetching the rest from the JVM."""
        if not self.exists(name):
            return None
        statuses = self._fs.globStatus(
            self._path_class(f"{escape_glob(self.path(name))}/[!.]*")
        )
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Encode `text` as UTF-8 and write it with `publish_bytes`."""
        return self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> bool:
        """Write a small file atomically. Return False if it already exists."""
        if self.exists(name):
            return False
        target_path = self._entry(name)
        temp_path = self._path_class(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._fs.rename(temp_path, target_path)

    def _entry(self, name: str):
        return self._path_class(self.path(name))


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
