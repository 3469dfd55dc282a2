"""Small file-system actions on shared storage through Hadoop's FileSystem API.

The same calls work for local paths, HDFS and object stores, because they go
through the session's Hadoop configuration rather than the driver's local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, uri: str):
        path = self._jvm.org.apache.hadoop.fs.Path(uri)
        return path, path.getFileSystem(self._conf)

    def exists(self, uri: str) -> bool:
        path, fs = self._path(uri)
        return bool(fs.exists(path))

    def is_dir(self, uri: str) -> bool:
        path, fs = self._path(uri)
        return bool(fs.getFileStatus(path).isDirectory())

    def mkdirs(self, uri: str) -> None:
        path, fs = self._path(uri)
        fs.mkdirs(path)

    def write_text(self, uri: str, text: str) -> None:
        path, fs = self._path(uri)
        out = fs.create(path, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, uri: str) -> str:
        path, fs = self._path(uri)
        stream = fs.open(path)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_dirs(self, uri: str) -> list[str]:
        path, fs = self._path(uri)
        if not fs.exists(path):
            return []
        return sorted(str(s.getPath().toString()) for s in fs.listStatus(path) if s.isDirectory())

    def find(self, pattern: str) -> list[str]:
        """The paths that match a pattern with ``*``."""
        path, fs = self._path(pattern)
        return [str(s.getPath().toString()) for s in fs.globStatus(path) or []]

    def rename(self, uri: str, name: str) -> None:
        """Give a file its final name, which must be free; readers see it whole or not at all."""
        path, fs = self._path(uri)
        if not fs.rename(path, self._path(name)[0]):
            raise OSError(f"cannot rename {uri} to {name}")

    def delete_own(self, uri: str) -> None:
        """Remove a folder this run created itself (never a caller's path)."""
        path, fs = self._path(uri)
        if fs.exists(path):
            fs.delete(path, True)
