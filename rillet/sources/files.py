"""Small file-system steps through Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores: existence checks, atomic
renames for commit markers, listing, and tiny text files."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside `folder` (empty if it is missing)."""
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _jvm_path(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a path this library created earlier in the same run."""
    fs, p = _jvm_path(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, payload: dict) -> bool:
    """Write `payload` to `path` atomically: to a hidden temporary name in the
    same folder, then renamed into place. False if `path` already existed
    (another attempt published first); the temporary file is removed."""
    folder, name = path.rsplit("/", 1)
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    write_text(spark, tmp, json.dumps(payload, sort_keys=True))
    if exists(spark, path):
        delete_own(spark, tmp)
        return False
    ok = rename(spark, tmp, path)
    if not ok:
        delete_own(spark, tmp)
    return ok


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(read_text(spark, path))


def set_mtime(spark: SparkSession, path: str, millis: int) -> None:
    fs, p = _jvm_path(spark, path)
    fs.setTimes(p, int(millis), -1)


def mtimes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Modification times (ms) of the files directly inside `folder`."""
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return {}
    return {str(s.getPath().getName()): int(s.getModificationTime()) for s in fs.listStatus(p) if s.isFile()}
