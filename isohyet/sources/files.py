"""Small-file I/O and directory listings on any Hadoop-compatible file system. Deletion is deliberately unsupported."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._apache = spark._jvm.org.apache
        self._hadoop_path = self._apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, name: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._at(name)) if self.exists(name) else []
        return [status.getPath().getName() for status in statuses]

    def matching(self, name: str, pattern: str) -> list[str]:
        """Return the paths under a subfolder that match a glob pattern, relative to that subfolder.

        The listing is fetched as a single string to avoid one JVM call per path.
        """
        statuses = self._files.globStatus(self._at(f"{name}/{pattern}"))
        listing = self._apache.commons.lang3.ArrayUtils.toString(
            self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        return re.findall(rf"/{re.escape(name)}/([^,}}]+)", listing)

    def make(self, name: str) -> None:
        self._files.mkdirs(self._at(name))

    def size(self, name: str) -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = self._at(f"_drafts/{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.make(name.rpartition("/")[0])
        return not self.exists(name) and self._files.rename(temp_path, self._at(name))
