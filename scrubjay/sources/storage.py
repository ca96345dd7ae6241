"""Where jobs write, and how a write becomes visible.

Jobs write under one shared work folder: the session's ``spark.checkpoint.dir``
(the cluster's shared storage), unless the runtime setting ``scrubjay.work.dir``
points a session at another shared folder. With neither set, a session on one
machine uses a folder under ``spark.sql.warehouse.dir`` and registers it as the
checkpoint folder; on a cluster the job stops and asks for the setting.

Writes never append to, and never delete, an existing table. Each write goes
to a fresh version folder and becomes visible through a small commit marker
written after the data; readers follow the newest marker. A job stopped half
way leaves an uncommitted folder behind that nobody reads, so rerunning a job
replaces its output instead of duplicating it.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_COMMIT_PREFIX = "_COMMITTED-"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get("scrubjay.work.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_scrubjay_checkpoints"
    root = root.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def dataset_key(*parts: object) -> str:
    """A short stable folder name for an input location and its parameters."""
    text = "|".join(str(p) for p in parts)
    name = str(parts[0]).rstrip("/").rsplit("/", 1)[-1] if parts else "data"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return f"{safe}-{hashlib.sha1(text.encode()).hexdigest()[:12]}"


def job_dir(spark: SparkSession, job: str, *key: object) -> str:
    """Folder owned by one job over one input (and parameter set)."""
    return f"{work_root(spark)}/scrubjay/{job}/{dataset_key(*key)}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def _new_version_name() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _mark_committed(spark: SparkSession, table_dir: str, version: str) -> None:
    fs, _ = _jvm_fs(spark, table_dir)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{table_dir}/{_COMMIT_PREFIX}{version}")
    fs.create(marker, False).close()


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of all committed versions of a table, oldest first."""
    committed = sorted(n[len(_COMMIT_PREFIX):] for n in list_names(spark, table_dir)
                       if n.startswith(_COMMIT_PREFIX))
    return [f"{table_dir}/v={version}" for version in committed]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a table, or None."""
    return next(reversed(committed_versions(spark, table_dir)), None)


def write_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                check: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``table_dir``.

    Returns the version path. The data lands before the commit marker, so a
    stop during the write, or an error that ``check`` raises on the written
    rows, leaves the previous version visible.
    """
    spark = df.sparkSession
    version = _new_version_name()
    path = f"{table_dir}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if check:
        check(spark.read.parquet(path))
    _mark_committed(spark, table_dir, version)
    return path


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = latest_version(spark, table_dir)
    return None if path is None else spark.read.parquet(path)


def write_and_read(df: DataFrame, table_dir: str, partition_by: list[str] | None = None
                   ) -> DataFrame:
    """Write a new version and return it read back, which also cuts lineage."""
    path = write_table(df, table_dir, partition_by)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared work folder and read it back.

    Later steps start from the written files, so a lost executor costs only
    the tasks reading them. Unlike an RDD checkpoint, the input is computed
    once (a checkpoint runs its input a second time to write it).
    """
    return scratch_table(df)


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Size and modification time of every file under ``paths`` (metadata only),
    so a run folder keyed on it changes when the input changes."""
    parts = []
    for p in paths:
        fs, jpath = _jvm_fs(spark, p)
        if not fs.exists(jpath):
            parts.append(f"{p}:missing")
            continue
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file ``folder/name`` (a commit point)."""
    fs, _ = _jvm_fs(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    fs.create(path, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _jvm_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def _scratch_dir(spark: SparkSession) -> str:
    return f"{work_root(spark)}/scrubjay/_scratch"


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that nothing has used yet, under the work folder."""
    return f"{work_root(spark)}/scrubjay/{name}/{_new_version_name()}"


def scratch_write(df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder under the work folder; return it read
    back together with that folder, so the caller can drop it once done."""
    spark = df.sparkSession
    path = f"{_scratch_dir(spark)}/{_new_version_name()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh folder under the work folder and read it back,
    fixing its values (and cutting lineage) for later steps of the same job."""
    return scratch_write(df)[0]


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder made by :func:`scratch_write` in this run, once nothing
    reads it any more. Any other path is refused."""
    root = _scratch_dir(spark) + "/"
    if not path.startswith(root) or "/" in path[len(root):]:
        raise ValueError(f"not a scratch folder: {path}")
    fs, jpath = _jvm_fs(spark, path)
    fs.delete(jpath, True)
