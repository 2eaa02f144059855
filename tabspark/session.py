"""Working folders for checkpoints and written tables.

Everything the library writes goes under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster).  Each run
gets a fresh sub-folder, so a job never touches a path it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_MADE_HERE: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    The setting is read from the session.  Only a local session without one
    gets a private folder; a cluster session without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tabspark-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder, unique to this call, under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/tabspark/{label}-{uuid.uuid4().hex[:12]}"
    _MADE_HERE.add(path)
    return path


def made_here(path: str) -> bool:
    """True when ``path`` lies inside a folder created by this process."""
    path = path.rstrip("/")
    return any(path == p or path.startswith(p + "/") for p in _MADE_HERE)
