"""Session-level helpers: where jobs keep their tables, checkpoints and run folders.

Jobs that write (loads, streams, stored reports) need a folder every executor
can reach. The cluster names one in ``spark.checkpoint.dir``; all run folders
live under it. Only a local session with no such setting gets a folder of its
own, the way a test would.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PACKAGE_FOLDER = "tripweave"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# Folders chosen for local sessions that name no shared folder, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own (kept
    for the life of the application, and used for Spark's checkpoints too); a
    cluster session without it is an error, because a folder on one machine
    would be invisible to the others.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach "
                "(for example on HDFS or object storage)"
            )
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="tripweave-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(join(root, PACKAGE_FOLDER, "rdd-checkpoints"))
    return root


def join(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping any URI scheme of ``base``."""
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return join(shared_root(spark), PACKAGE_FOLDER, job, uuid.uuid4().hex)


def table_path(data_dir: str, table: str) -> str:
    """Path of one Parquet table in a data folder."""
    return join(data_dir, f"{table}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach; other errors are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder, in order; none if there is no such folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []
