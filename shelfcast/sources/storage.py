"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders matching a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def make_exists_check(spark: SparkSession, folder: str) -> Callable[[str], bool]:
    """Return a predicate that checks whether a name exists in a folder without listing the folder."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    return lambda name: file_system.exists(hadoop_path.suffix(f"/{name}"))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of the files and folders matching a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = _resolve_path(spark, f"{folder}/_{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _, target_path = _resolve_path(spark, f"{folder}/{name}")
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise OSError(f"Could not create {folder}/{name}")


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a UTF-8 text file using ``create_file_atomically``."""
    create_file_atomically(spark, folder, name, text.encode())


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder
