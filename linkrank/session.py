"""Session helpers: where checkpoints and job outputs live.

Iterative jobs cut their lineage with reliable checkpoints and write their
reports as tables.  Both go under the folder the cluster names in
``spark.checkpoint.dir`` (a folder every executor can reach).  Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where none exists."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/linkrank-out/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder of a job that continues where an earlier run of it stopped.

    It is the same for every run over ``tables_dir`` if the setting
    ``spark.linkrank.state.dir`` names a shared folder, and new otherwise.
    """
    root = spark.conf.get("spark.linkrank.state.dir", None)
    if not root:
        return scratch_path(spark, name)
    inputs = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{name}-{inputs}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to lay out persisted tables."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any path exists, so that a long job doesn't fail at its end."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"{path} exists; choose another folder or allow overwriting")
