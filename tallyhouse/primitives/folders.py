"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

_MAX_PARALLEL_OPENS = 16


class HadoopPath:
    """A path on a Hadoop file system, with file operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return type(self)(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        parent_path, separator, _ = self.path.rpartition("/")
        return type(self)(self.spark, parent_path if separator else ".")

    def absolute(self) -> HadoopPath:
        file_system, jvm_path = self._open()
        return type(self)(self.spark, file_system.makeQualified(jvm_path).toString())

    def exists(self) -> bool:
        file_system, jvm_path = self._open()
        return file_system.exists(jvm_path)

    def is_file(self) -> bool:
        file_system, jvm_path = self._open()
        return file_system.isFile(jvm_path)

    def create(self) -> HadoopPath:
        file_system, jvm_path = self._open()
        file_system.mkdirs(jvm_path)
        return self

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        file_system, jvm_path = self._open()
        with closing(file_system.create(jvm_path, False)) as file:
            file.write(content)

    def children(self) -> list[HadoopPath]:
        """List the directory entries sorted by name, excluding those that Spark treats as hidden."""
        file_system, jvm_path = self._open()
        if not file_system.exists(jvm_path):
            return []
        names = sorted(
            status.getPath().getName() for status in file_system.listStatus(jvm_path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, jvm_path = self._open()
        return file_system.getContentSummary(jvm_path).getLength()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        file_system, destination = target._open()
        if file_system.exists(destination):
            raise FileExistsError(target.path)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(self._open()[1], destination):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete recursively. Use only on a uniquely named directory that the caller has just created."""
        file_system, jvm_path = self._open()
        file_system.delete(jvm_path, True)

    def _open(self):
        jvm_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm_path


class TextFileInfo(NamedTuple):
    """File metadata available without a full read. ``first_line`` is None for an empty file."""

    pattern: str
    size: int
    is_compressed: bool
    first_line: str | None


def list_text_files(spark: SparkSession, path: str) -> list[TextFileInfo]:
    """List the files Spark would read at ``path``, each with a glob-escaped ``pattern`` matching only that file."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
    uri_class = jvm.java.net.URI
    io = jvm.java.io
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    )

    def inspect_file(uri: str) -> TextFileInfo:
        jvm_path = path_class(uri_class(uri))
        file_system = jvm_path.getFileSystem(hadoop_conf)
        codec = codec_factory.getCodec(jvm_path)
        pattern = re.sub(r"[][{}*?\\]", r"\\\g<0>", jvm_path.toString())
        size = file_system.getFileStatus(jvm_path).getLen()
        raw_stream = file_system.open(jvm_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            first_line = io.BufferedReader(
                io.InputStreamReader(stream, "UTF-8")
            ).readLine()
        return TextFileInfo(pattern, size, codec is not None, first_line)

    with ThreadPoolExecutor(_MAX_PARALLEL_OPENS) as pool:
        return list(pool.map(inspect_file, spark.read.text(path).inputFiles()))
