"""Where jobs keep the files they write.

Jobs that persist intermediate state (PageRank rounds, stream checkpoints,
quarantine tables) write under the session's ``spark.checkpoint.dir``, which on
a cluster must name a shared file system. A local session without one gets a
fresh temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so that jobs can cut lineage and survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="meridian-ckpt-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/meridian/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a table in a new folder, to cut its lineage or to read it more than once."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def resumable_dir(spark: SparkSession, name: str) -> str:
    """A work folder for job ``name`` that a restarted application finds again.

    The folder sits under the configured ``spark.checkpoint.dir``, not under the
    per-application folder that Spark makes inside it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/meridian-resumable/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def modified_at(spark: SparkSession, path: str) -> float:
    """When a file was last written, in seconds since 1970."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(p).getModificationTime() / 1000


def write_bytes(spark: SparkSession, path: str, data: bytes, overwrite: bool = False) -> None:
    """Write a small file to any file system that Spark can reach; without ``overwrite``, only a new one."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(sc._jsc.hadoopConfiguration()).create(p, overwrite)
    try:
        out.write(data)
    finally:
        out.close()


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return [found.getPath().getName() for found in p.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(p)]
