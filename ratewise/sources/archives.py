"""Zip archive unpacking: the text lines of every member of every archive.

Spark's file readers do not open zip files, so archives (stored as binary
rows) are unpacked by ``mapInPandas``: each task opens its archives with
the standard library, emits lines in bounded Arrow batches, and reports
archives that cannot be read.  Archives are spread over tasks by id
first, since one stored file of archives is otherwise read by one task.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNPACKED_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

#: Lines of a member are read and passed on in pieces of about this many bytes.
_BATCH_BYTES = 4 << 20

#: What the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_UNREADABLE = (
    zipfile.BadZipFile,
    zipfile.LargeZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    ValueError,
    RuntimeError,
    LookupError,
)


def _error_row(archive_id: int, path: str, exc: Exception) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "archive_id": [archive_id],
            "path": [path],
            "member": [None],
            "line_no": [None],
            "line": [None],
            "error": [f"{type(exc).__name__}: {exc}"],
        }
    )


def _unpack_one(archive_id: int, path: str, content: bytes) -> Iterator[pd.DataFrame]:
    """Yield line batches of one archive, or one error row if it cannot be read.

    The archive is verified (directory and member checksums) before any
    line is emitted, so an unreadable archive yields no line at all.  Both
    passes decompress a piece at a time, so memory does not grow with a member.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        broken = archive.testzip()
        if broken is not None:
            raise zipfile.BadZipFile(f"bad member {broken}")
    except _UNREADABLE as exc:
        yield _error_row(archive_id, path, exc)
        return
    with archive:
        for member in archive.infolist():
            if member.is_dir():
                continue
            line_no = 1
            with io.BufferedReader(archive.open(member), _BATCH_BYTES) as file:
                while lines := file.readlines(_BATCH_BYTES):  # split on LF only
                    yield pd.DataFrame(
                        {
                            "archive_id": archive_id,
                            "path": path,
                            "member": member.filename,
                            "line_no": range(line_no, line_no + len(lines)),
                            "line": [line.removesuffix(b"\n").decode("utf-8", errors="replace") for line in lines],
                            "error": None,
                        }
                    )
                    line_no += len(lines)


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive_id, path, content in zip(batch["archive_id"], batch["path"], batch["content"]):
            for frame in _unpack_one(int(archive_id), path, bytes(content)):
                yield frame.astype({"archive_id": "int64", "line_no": "Int64"})


def unpack_archives(archives: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every member line of every readable archive, plus one error row per unreadable one.

    Columns: archive_id, path, member, line_no, line, error (null on line rows).
    """
    spark = archives.sparkSession
    tasks = tasks or spark.sparkContext.defaultParallelism
    spread = archives.select("archive_id", "path", "content").repartition(tasks, "archive_id")
    return spread.mapInPandas(_unpack_batches, UNPACKED_SCHEMA)


def archive_lines(unpacked: DataFrame) -> DataFrame:
    """The line rows: archive_id, path, member, line_no, line."""
    return unpacked.where(F.col("error").isNull()).select("archive_id", "path", "member", "line_no", "line")


def unreadable_archives(unpacked: DataFrame) -> DataFrame:
    """Archives that could not be opened: archive_id, path, error."""
    return unpacked.where(F.col("error").isNotNull()).select("archive_id", "path", "error")
