"""Where intermediate and output tables live.

Intermediate tables (a staged copy that cuts a long lineage, a stream's
checkpoint, an incremental target in tests) go under the session's checkpoint
folder, which on a cluster is a shared, fault-tolerant location named by
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shipstats-checkpoint-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for intermediate tables")
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The folder that the checkpoint setting names, the same in every session; Spark adds a subfolder for each session."""
    return checkpoint_root(spark).rsplit("/", 1)[0] + "/shipstats"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/shipstats/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the scratch area and read it back.

    This cuts the lineage: later jobs scan the staged columns they need instead
    of recomputing shuffles, and a lost executor re-reads files rather than
    re-running the upstream plan.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version_id() -> str:
    """Sortable version folder name: milliseconds since the epoch plus a random suffix."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file that readers see whole or not at all."""
    fs, p = _fs(spark, path)
    _, unfinished = _fs(spark, f"{path}.unfinished-{uuid.uuid4().hex}")
    out = fs.create(unfinished)
    try:
        out.write(text.encode())
    finally:
        out.close()
    if not fs.rename(unfinished, p):
        raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []
