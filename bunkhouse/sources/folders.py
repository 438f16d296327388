"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from uuid import uuid4

from pyspark.sql import SparkSession

HADOOP_PATH = "org.apache.hadoop.fs.Path"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, folder: str, name: str, content: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    temp_path = f"{folder}/_{uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    move(spark, temp_path, folder, name)


def create_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, folder: str, name: str) -> None:
    """Move a file or folder into a folder on the same file system. An existing target is never overwritten."""
    create_folder(spark, folder)
    file_system, target = _get_filesystem_and_path(spark, f"{folder}/{name}")
    if file_system.exists(target) or not file_system.rename(
        _get_filesystem_and_path(spark, source)[1], target
    ):
        raise FileExistsError(f"{folder}/{name} was written by another run")
