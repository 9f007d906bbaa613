"""Small file-system helpers over Hadoop's FileSystem API, so store folders
work on any file system Spark can write (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def complete_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that a finished Spark job wrote, found in one listing."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/*/_SUCCESS")
    return [st.getPath().getParent().getName() for st in fs.globStatus(p) or []]


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> bool:
    """Write a small text file; False, and nothing written, where the file exists already."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    out = fs.create(p, False)
    out.write(bytearray("\n".join(lines).encode()))
    out.close()
    return True


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of a small text file."""
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8").split("\n")
    finally:
        source.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly in ``path`` (hidden ones excluded)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()]
    return [n for n in names if not n.startswith(("_", "."))]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[x.strip("/") for x in parts]])


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under ``path`` (0 when it does not exist)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0
