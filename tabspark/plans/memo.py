"""Reuse of expensive results inside one process.

Tuning and the final fit feed several jobs (leaderboard, predictions,
importances, the end-to-end study).  Results are kept per input folder and
are reused only while the input files keep their size and modification time.
"""

from __future__ import annotations

import threading

from pyspark.errors import AnalysisException

from tabspark.session import run_folder
from tabspark.sources.tables import save_table

_LOCK = threading.Lock()
_STORE: dict = {}


def _fingerprint(spark, data_dir: str) -> tuple:
    """Path, size and time of every file below the folder, as its own file system tells them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def remember(spark, name: str, data_dir: str, compute):
    """``compute()`` once per (session, name, input folder state) in this process."""
    key = (spark.sparkContext.applicationId, name, _fingerprint(spark, data_dir))
    with _LOCK:
        if key in _STORE:
            return _STORE[key]
    value = compute()
    with _LOCK:
        _STORE[key] = value
    return value


def stored(spark, name: str, data_dir: str, rows):
    """The table that ``rows()`` describes, worked out and written once; once more if its folder has gone since."""
    def write() -> str:
        path = f"{run_folder(spark, name)}/rows"
        save_table(rows(), path)
        return path

    path = remember(spark, f"stored:{name}", data_dir, write)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return save_table(rows(), f"{run_folder(spark, name)}/rows")
