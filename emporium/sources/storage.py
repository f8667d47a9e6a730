"""Small storage helpers over Hadoop's file-system API (works for local, HDFS and object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Stored tables are mostly ids and hashed keys, which Parquet's default codec hardly makes smaller.
COMPRESSION = "zstd"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).isFile()


def completed(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that a Spark job finished writing."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    folders = [status.getPath() for status in fs.listStatus(p) if status.isDirectory()]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [folder.getName() for folder in folders if fs.exists(done(folder, "_SUCCESS"))]


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def output_root(spark: SparkSession, name: str = "emporium") -> str:
    """Default location for stored tables: a folder under the session's warehouse, which a cluster must share."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{name}"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A text naming every file under ``paths`` with its size and modification time."""
    lines = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        if not fs.exists(p):
            lines.append(f"{path}:missing")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            lines.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return "\n".join(sorted(lines))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace the small text file at ``path`` (used for build markers)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of the small text file at ``path``, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
