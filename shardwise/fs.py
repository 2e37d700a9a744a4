"""Small file-system helpers over Hadoop's FileSystem, so they work on any shared storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files directly in ``folder`` (markers and hidden files excluded)."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing it if present."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    if not fs.rename(s, d):
        raise RuntimeError(f"could not rename {src} to {dst}")


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of the files under ``paths`` (names, sizes, modification times), used to
    reuse a layout derived from them only while they are unchanged."""
    import hashlib

    h = hashlib.sha1()
    for p in paths:
        fs, hpath = _fs_and_path(spark, p)
        it = fs.listFiles(hpath, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly in ``folder``."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))
