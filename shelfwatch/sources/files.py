"""Small file-system helpers over Hadoop's FileSystem API.

Going through Hadoop keeps the stores working on any cluster file system
(HDFS, object stores) the session can reach, not just local disk.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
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
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole text, unless there already is one; whether it was created.

    Of several writers that try the same path at once, one succeeds. The text is
    written to a file of its own first, which then takes the name: by a hard link
    on a local disk, elsewhere by a rename, which must not replace files (as on HDFS).
    """
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.getUri().getScheme() != "file":
        created = not fs.exists(target) and bool(fs.rename(draft, target))
    else:
        one, other = (jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, draft))
        try:
            jvm.java.nio.file.Files.createLink(one, other)
            created = True
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in str(error.java_exception):
                raise
            created = False
    fs.delete(draft, False)
    return created


def read_published(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and text of the newest of the numbered files in a folder; 0 and None without any."""
    fs, p = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    number = max((int(name) for name in names if name.isdigit()), default=0)
    if not number:
        return 0, None
    stream = fs.open(_fs(spark, f"{folder}/{number}")[1])
    try:
        return number, spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
