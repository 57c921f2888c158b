"""File-system helpers through Hadoop's FileSystem API.

Going through the JVM's FileSystem (not ``os.path``) makes existence checks,
listings and renames work for every scheme the cluster can read: local files,
HDFS and object stores alike.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists. Only "not found" is false; any other failure raises."""
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; ``dst`` must not exist yet."""
    fs, s = _jvm_path(spark, src)
    _, d = _jvm_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it does not exist)."""
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def parent_and_name(path: str) -> tuple[str, str]:
    trimmed = path.rstrip("/")
    parent, _, name = trimmed.rpartition("/")
    return parent, name


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _jvm_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Make ``path`` and the folders above it, where they are missing."""
    fs, p = _jvm_path(spark, path)
    fs.mkdirs(p)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. Callers pass only folders that they made themselves in the same run."""
    fs, p = _jvm_path(spark, path)
    fs.delete(p, True)


def is_written(spark: SparkSession, path: str) -> bool:
    """True if a table was written to ``path`` to its end."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker), replacing it if present."""
    fs, p = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
