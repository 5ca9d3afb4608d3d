"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and path for a location, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, path = resolve_path(spark, directory)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def list_files(spark: SparkSession, *locations: str) -> DataFrame:
    """Recursively list the files at the locations, excluding marker and hidden files.

    The columns are ``path``, ``length``, ``modificationTime`` and ``content`` (loaded only if used).
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(locations))
    )


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    create_bytes(spark, location, text.encode())


def create_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file. Raises ``FileExistsError`` if it already exists."""
    filesystem, path = resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.unfinished")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)
