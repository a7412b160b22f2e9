"""Hadoop FileSystem helpers: list, rename and remove files on any Spark file system.

Only file metadata reaches the driver through these calls; data stays on the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    name: str
    size: int
    modified_ms: int


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def list_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """Data files directly inside ``folder`` (hidden and marker files skipped)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        if st.isDirectory():
            continue
        name = st.getPath().getName()
        if name.startswith((".", "_")):
            continue
        out.append(FileInfo(st.getPath().toString(), name, int(st.getLen()), int(st.getModificationTime())))
    return sorted(out, key=lambda f: f.name)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    jdst = _jvm(spark).org.apache.hadoop.fs.Path(dst)
    if fs.exists(jdst):
        fs.delete(jdst, True)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the calling job created itself in this run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    fs, jpath = _fs(spark, path)
    fs.setTimes(jpath, int(millis), -1)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a stored schema, a marker) through Hadoop."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
