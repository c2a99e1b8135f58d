"""Hadoop FileSystem helpers for folder listings and small marker files on any supported file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from chargelake.errors import MissingInputError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise :class:`MissingInputError` if ``path`` does not exist. ``what`` describes the input in the message."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} not found: {path}")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or of all files under it if it is a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_children(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names directly in ``folder`` that match ``pattern``, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of all immediate subfolders of ``folder``, using a single listing call."""
    fs, hadoop_path = _resolve(spark, folder)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to ``folder``, that match a glob ``pattern`` of one or more levels."""
    fs, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def filter_existing(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the relative paths in ``names`` that exist under ``folder``."""
    (fs, _), path_class = _resolve(spark, folder), _get_hadoop_path_class(spark)
    return [name for name in names if fs.exists(path_class(f"{folder}/{name}"))]


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a fully qualified URI, matching how Spark reports its input files."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating any missing parent folders."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by :func:`write_text`."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def move_all(
    spark: SparkSession, folder: str, moves: Iterable[tuple[str, str]]
) -> None:
    """Rename paths under ``folder`` in order, skipping moves whose target exists so that retries are idempotent."""
    (fs, _), path_class = _resolve(spark, folder), _get_hadoop_path_class(spark)
    created_parents = set()
    for source, target in moves:
        target_path = path_class(f"{folder}/{target}")
        parent = target.rpartition("/")[0]
        if parent not in created_parents:
            created_parents.add(parent)
            fs.mkdirs(target_path.getParent())
        if not fs.exists(target_path) and not fs.rename(
            path_class(f"{folder}/{source}"), target_path
        ):
            raise OSError(f"could not rename {source} to {target} in {folder}")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def working_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder under ``parent``, and delete it when the context exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    make_temporary_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
