"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that materialise intermediate tables write them under the folder the
cluster names in ``spark.checkpoint.dir`` so that lost executors never take
intermediate results with them.  A private local folder is used only when
the session names none and runs in local mode, as in a laptop or test
session; a cluster session without the setting is refused.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: The folder behind each table that this process materialised and has not released yet.
_stage_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratewise-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one job's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, name: str = "stage", partition_by: str | None = None, path: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return a DataFrame reading it.

    Cuts the lineage of multi-stage jobs (splits, iterative fits) so that
    plans stay small and a lost executor recomputes nothing upstream.  The
    data is computed once (a checkpoint of an uncached plan computes it
    twice), and later reads prune columns and push filters into the scan.
    With ``partition_by`` the table is stored one folder per value of that
    column, so a filter on it reads only the matching folders.  ``path``
    names a new folder to write instead of a fresh one under the
    checkpoint folder; such a table is for later jobs too and is never
    released.
    """
    spark = df.sparkSession
    folder = path or scratch_path(spark, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder).select(*df.columns)
    if path is None:
        _stage_folders[table] = folder
        for stages in _open_stages:
            stages.made[folder] = set()
    return table


def release(*tables: DataFrame) -> None:
    """Delete the stored files of tables that :func:`materialize` returned in this process.

    Call it once nothing will read them again, such as for the previous
    sweep of an iterative job.  Any other DataFrame is left alone.
    """
    for table in tables:
        path = _stage_folders.pop(table, None)
        if path:
            _delete(table.sparkSession, path)


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _delete(spark: SparkSession, path: str) -> None:
    folder, files = _file_system(spark, path)
    files.delete(folder, True)


class StageTables:
    """Tables that jobs store for themselves while this is open, and which jobs still read them.

    Results are computed late, so a job's tables must outlive the call that
    made them.  Name each result with :meth:`reading` and call
    :meth:`finished` once it is written: a table goes with its last reader.
    Closing deletes what no job reads::

        with StageTables(spark) as stages:
            result = stages.reading("profile", profile_job(spark, folder))
            result.write.parquet(target)
            stages.finished("profile")
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: dict[str, set[str]] = {}
        self._released: dict[str, tuple[int, list[str]]] = {}
        self._jobs: dict[str, set[str]] = {}

    def __enter__(self) -> StageTables:
        _open_stages.append(self)
        return self

    def __exit__(self, *failure) -> None:
        _open_stages.remove(self)
        self._release(set(self.made))

    def reading(self, job: str, result: DataFrame) -> DataFrame:
        """Keep all tables behind ``result`` until ``job`` is finished."""
        files = {part for file in result.inputFiles() for part in file.split("/")}
        for folder, readers in self.made.items():
            if folder.rsplit("/", 1)[-1] in files:
                readers.add(job)
                self._jobs.setdefault(folder, set()).add(job)
        return result

    def finished(self, job: str) -> None:
        """Delete the tables that only ``job`` was still reading."""
        read = {folder for folder, readers in self.made.items() if job in readers}
        for folder in read:
            self.made[folder].discard(job)
        self._release(read)

    def _release(self, folders: set[str]) -> None:
        for path in folders:
            if not self.made[path]:
                folder, files = _file_system(self.spark, path)
                size = files.getContentSummary(folder).getLength() if files.exists(folder) else 0  # a job may have released it
                _delete(self.spark, path)
                self._released[path] = size, sorted(self._jobs.get(path, ()))
                del self.made[path]

    def report(self) -> DataFrame:
        """``table_name, n_bytes, jobs, released``: every table made, the bytes it freed and the jobs that read it."""
        rows = [(path.rsplit("/", 1)[-1], *freed, True) for path, freed in self._released.items()]
        rows += [(path.rsplit("/", 1)[-1], 0, sorted(readers), False) for path, readers in self.made.items()]
        return self.spark.createDataFrame(rows, "table_name string, n_bytes long, jobs array<string>, released boolean")


_open_stages: list[StageTables] = []


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ratewise") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """A short text that changes whenever a file under ``path`` is added, removed or rewritten.

    Built from the listing only (path, size, modification time of every
    file, combined by a distributed XOR of their hashes); no file content
    is read.
    """
    listing = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    row = listing.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
    ).first()
    return f"{int(row['n'])}-{int(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def stored_path(spark: SparkSession, family: str, key: str) -> str | None:
    """The folder of a complete table stored earlier for ``key`` (see :func:`mark_stored`), or None.

    Only a table whose marker was written after its write committed
    counts, so a run that failed half-way is never read.
    """
    pattern = f"{checkpoint_root(spark).rstrip('/')}/{family}/{key}--*.done"
    try:
        marks = spark.read.parquet(pattern).select("table_path").collect()
    except AnalysisException:
        return None
    return sorted(r["table_path"] for r in marks)[0] if marks else None


def stored_table(spark: SparkSession, family: str, key: str) -> DataFrame | None:
    """The complete table stored earlier for ``key``, or None."""
    path = stored_path(spark, family, key)
    return spark.read.parquet(path) if path else None


def store_path(spark: SparkSession, family: str, key: str) -> str:
    """A new folder for a table stored under ``key``; call :func:`mark_stored` once it is written."""
    return f"{checkpoint_root(spark).rstrip('/')}/{family}/{key}--{uuid.uuid4().hex}"


def mark_stored(spark: SparkSession, path: str) -> None:
    """Record that the table at ``path`` (from :func:`store_path`) is complete."""
    spark.createDataFrame([(path,)], "table_path string").coalesce(1).write.parquet(f"{path}.done")
