"""File-system checks through Hadoop's FileSystem API, so the same code works on local disks and object stores.

These are driver-side metadata calls (exists, list, rename); no data passes through them.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import SparkSession

# Number of the task and of the file within it, in the names that Spark gives to data files.
PART_FILE = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def holds_data(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one data file (names starting with '.' or '_' are not data)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False


def path_of_uri(spark: SparkSession, uri: str) -> str:
    """The path that a percent-encoded URI, such as Spark's file metadata holds, stands for."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString()


def finished_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the whole outputs in ``folder``, named ``<number>-<id>``, by number.

    An output is whole once the job that wrote it has left its ``_SUCCESS`` mark, its last step. Outputs of jobs that
    failed or still run are thus never seen.
    """
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    whole = [name for name in names if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, f"{name}/_SUCCESS"))]
    return [f"{folder}/{name}" for name in sorted(whole, key=lambda name: (output_number(name), name))]


def output_number(path: str) -> int:
    return int(path.rsplit("/", 1)[-1].split("-")[0])


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    return bool(fs.rename(s, d))


def delete(spark: SparkSession, path: str) -> bool:
    """Remove a folder this library wrote earlier in the same run (callers guarantee that)."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.delete(p, True))


def age_in_written_order(spark: SparkSession, folder: str) -> None:
    """Give the files that one Spark job wrote to ``folder`` rising modification times, in the order of their rows.

    Tasks finish in any order, while the file stream source takes the oldest file first.
    """
    fs, p = _fs_and_path(spark, folder)
    paths = [status.getPath() for status in fs.listStatus(p)]
    written = {tuple(map(int, m.groups())): path for path in paths if (m := PART_FILE.match(path.getName()))}
    first = int(time.time() * 1000) - len(written)
    for i, key in enumerate(sorted(written)):
        fs.setTimes(written[key], first + i, -1)
    if written and fs.getFileStatus(written[min(written)]).getModificationTime() != first:
        raise RuntimeError(f"the file system of {folder} keeps no set modification times")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_smaller_than(spark: SparkSession, path: str, limit: int, max_entries: int = 1000) -> bool:
    """True when the data under ``path`` totals fewer than ``limit`` bytes.

    A file answers from its status. A folder is walked only while it stays small: more than ``max_entries``
    entries, or a running total reaching ``limit``, ends the walk with False, so a large table costs a few
    listing calls, not a full recursive listing.
    """
    fs, p = _fs_and_path(spark, path)
    status = fs.getFileStatus(p)
    if status.isFile():
        return status.getLen() < limit
    total, seen, pending = 0, 0, [p]
    while pending:
        for child in fs.listStatus(pending.pop()):
            seen += 1
            if seen > max_entries:
                return False
            if child.isDirectory():
                pending.append(child.getPath())
            else:
                total += child.getLen()
                if total >= limit:
                    return False
    return True
