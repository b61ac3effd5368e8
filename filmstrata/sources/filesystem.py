"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *names])


def from_uri(uri: str) -> str:
    """Decode a percent-encoded file URI returned by Spark."""
    return unquote(uri)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read up to the first line feed, decompressing if needed. Return None for an empty file."""
    fs, hadoop_path = _locate(spark, path)
    jvm = spark._jvm
    codec_factory = getattr(
        jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    line = getattr(jvm, "org.apache.hadoop.io.Text")()
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    with closing(
        getattr(jvm, "org.apache.hadoop.util.LineReader")(stream, b"\n")
    ) as reader:
        has_line = reader.readLine(line) > 0
    return line.toString().removeprefix("\N{BYTE ORDER MARK}") if has_line else None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within its file system. The target must not already exist."""
    fs, src_path = _locate(spark, source)
    _, dst_path = _locate(spark, target)
    if fs.exists(dst_path) or not (
        fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)
    ):
        raise OSError(f"cannot move {source} to {target}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _locate(spark, join(parent, f"{prefix}-{uuid.uuid4().hex}"))
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot make a folder in {parent}")
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Like :func:`make_temporary_folder`, but delete the folder when the context exits."""
    temp_path = make_temporary_folder(spark, parent, prefix)
    try:
        yield temp_path
    finally:
        fs, hadoop_path = _locate(spark, temp_path)
        fs.delete(hadoop_path, True)
