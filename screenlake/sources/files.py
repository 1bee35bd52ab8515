"""File metadata utilities for any Hadoop-compatible file system. No row data is processed here."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import SparkSession

_MAX_OPEN_FILES = 64


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It has no content, so readers can never observe a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def data_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Recursively list the non-hidden files at or under ``path``, sorted by path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    file_infos = []
    for status in fs.listStatus(hadoop_path):
        info = FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        if not info.name.startswith(("_", ".")):
            file_infos += (
                data_files(spark, info.path) if status.isDirectory() else [info]
            )
    return sorted(file_infos)


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """Return the first non-blank line of each plain or compressed file, or None if it has none.

    All paths must be on the same file system. Like a listing, this costs one request per file,
    regardless of file size.
    """
    if not paths:
        return []
    hadoop = spark._jvm.org.apache.hadoop
    io = spark._jvm.java.io
    fs, _ = resolve_hadoop_path(spark, paths[0])
    codec_factory = hadoop.io.compress.CompressionCodecFactory(fs.getConf())
    path_cls = hadoop.fs.Path
    stream_reader_cls = io.InputStreamReader
    buffered_reader_cls = io.BufferedReader

    def read_first_line(path: str) -> str | None:
        hadoop_path = path_cls(path)
        codec = codec_factory.getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            lines = iter(
                buffered_reader_cls(stream_reader_cls(stream, "UTF-8")).readLine, None
            )
            lines_without_bom = (
                line.removeprefix("\N{BYTE ORDER MARK}") for line in lines
            )
            return next((line for line in lines_without_bom if line.strip(" \t")), None)
        finally:
            stream.close()

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(pool.map(read_first_line, paths))
