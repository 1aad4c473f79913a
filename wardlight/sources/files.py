"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and any missing parents, and return its fully qualified path."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def read_first_bytes(spark: SparkSession, uri: str, max_bytes: int) -> bytes:
    """Read up to `max_bytes` from the start of a file, given its URI as reported by Spark."""
    fs, hadoop_path = resolve_path(spark, spark._jvm.java.net.URI(uri))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    jvm = spark._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    # Concatenate the paths in the JVM to avoid a slow Py4J call per entry.
    listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    temp_path = f"{path}.{uuid4().hex}.tmp"
    fs, hadoop_path = resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, source = resolve_path(spark, path)
    _, target = resolve_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(new_path)
