"""Hadoop file system helpers for local storage, HDFS and object stores."""

import uuid
from contextlib import closing
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_from_uri(uri: str) -> str:
    """Normalize a URI reported by Spark to a form that Spark also accepts as a path."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def to_metadata_uri(uri: str) -> str:
    """Convert a listed URI (``file:///a``) to the format used in ``_metadata`` (``file:/a``)."""
    return uri.replace(":///", ":/", 1)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, normalized by :func:`path_from_uri`."""
    return path_from_uri(to_absolute_uri(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require(spark: SparkSession, path: str) -> None:
    """Fail fast if a source path is missing, rather than partway through a job."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No source at {path}")


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List data files recursively, one row each with its ``length``. All paths must exist."""
    for path in paths:
        require(spark, path)
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of immediate subdirectories, or ``[]`` if ``path`` is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the glob match that sorts last, or None if nothing matches."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically; fail if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job in the meantime")
