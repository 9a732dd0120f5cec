"""The numbered log that says which folders make up a store, and in which order.

Entry 1, 2, ... of ``{store}/_log`` names the folder of one finished write. An entry is
created whole and only if its number is free, so of two writers that finish at once
one takes the next number; no machine's clock matters. Folders without an entry, such
as those of failed or running writes, are not part of the store.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

LOG = "_log"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def is_local(fs) -> bool:
    return fs.getScheme() == "file"


def _write(fs, path, text: str) -> None:
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def _create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with ``text`` in one step; False if it is there already."""
    fs, target = file_system(spark, path)
    fs.mkdirs(target.getParent())
    draft = f"{path}.{uuid.uuid4().hex}"
    if is_local(fs):  # a local rename would replace the file; a link never does
        target, draft = target.toUri().getPath(), file_system(spark, draft)[1].toUri().getPath()
        with open(draft, "x", encoding="utf-8") as f:
            f.write(text)
        try:
            os.link(draft, target)
        except FileExistsError:
            return False
        finally:
            os.unlink(draft)
        return True
    draft = file_system(spark, draft)[1]
    _write(fs, draft, text)
    option = spark._jvm.org.apache.hadoop.fs.Options.Rename
    never_replace = spark._sc._gateway.new_array(option, 1)
    never_replace[0] = option.NONE
    files = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    try:
        files.rename(draft, target, never_replace)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def _numbers(spark: SparkSession, store: str) -> list[int]:
    fs, log = file_system(spark, f"{store.rstrip('/')}/{LOG}")
    names = [s.getPath().getName() for s in fs.listStatus(log)] if fs.exists(log) else []
    return sorted(int(n) for n in names if n.isdigit())


def _entry(store: str, number: int) -> str:
    return f"{store.rstrip('/')}/{LOG}/{number:012d}"


def commit(spark: SparkSession, folder: str) -> int:
    """Make a written ``folder`` the latest of its store; returns its number."""
    store, name = folder.rstrip("/").rsplit("/", 1)
    number = max(_numbers(spark, store), default=0) + 1
    while not _create_once(spark, _entry(store, number), name):
        number += 1
    return number


def folders(spark: SparkSession, store: str) -> list[str]:
    """The folders that make up a store now, oldest first: the latest snapshot and what was added after it."""
    parts: list[str] = []
    for number in reversed(_numbers(spark, store)):
        fs, path = file_system(spark, _entry(store, number))
        stream = fs.open(path)
        try:
            name = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        parts.append(f"{store.rstrip('/')}/{name}")
        if name.startswith("snapshot-"):
            break
    return parts[::-1]
