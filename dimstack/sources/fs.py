"""File-system metadata operations through Hadoop's FileSystem API (the
one Spark itself uses), so they work on any store Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._p(src), self._p(dst)):
            raise OSError(f"rename failed: {src} -> {dst}")

    def delete(self, path: str) -> None:
        """Remove a folder this run created (staging output)."""
        self._fs.delete(self._p(path), True)

    def state(self, path: str) -> tuple[int, int]:
        """Latest change and total size of a file, or of a folder and its files."""
        top = self._fs.getFileStatus(self._p(path))
        below = list(self._fs.listStatus(self._p(path))) if top.isDirectory() else []
        return max(s.getModificationTime() for s in [top, *below]), sum(s.getLen() for s in [top, *below])

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [str(s.getPath().getName()) for s in self._fs.listStatus(self._p(path)) if s.isDirectory()]

    def list_files(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [str(s.getPath().getName()) for s in self._fs.listStatus(self._p(path)) if s.isFile()]
