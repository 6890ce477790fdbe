"""Session helpers: the shared work folder for checkpoints and intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Model fits that run side by side. Each is a chain of short jobs, which leave most cores idle on their own.
FITS_AT_ONCE = 12


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it is
    used as given. Only a local session (as in tests) may leave it unset; a fresh
    local folder is then created. Anywhere else an unset folder is an error, since
    each executor would write to its own disk.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not is_local_master(sc.master):
            raise RuntimeError("set spark.checkpoint.dir to storage that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="panelcast-")
        sc.setCheckpointDir(current)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def is_local_master(master: str) -> bool:
    """Whether driver and executors are one process (``local``, ``local[8]``)."""
    return master == "local" or master.startswith("local[")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the shared folder for one job's intermediate output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be joined with os.path."""
    return path[5:] if path.startswith("file:") else path


def ensure_parent(path: str) -> None:
    p = local_path(path)
    if "://" not in p:
        os.makedirs(os.path.dirname(p) or ".", exist_ok=True)


def materialize(df, spark: SparkSession, label: str):
    """Write ``df`` to a new path under the shared folder and read it back.

    Cuts the lineage before iterative work (model fits make many passes), and the
    written copy survives the loss of an executor.
    """
    path = new_work_path(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def side_by_side(spark: SparkSession, work: Callable, items: Iterable) -> list:
    """``work`` of every item, in order, with up to ``FITS_AT_ONCE`` items submitting their Spark jobs at a time."""
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers (once per application).

    Jobs that run Python on the executors refer to functions of this package. A zip
    of its sources is built on the driver and served to the executors with
    ``addPyFile``, the same as passing it with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="panelcast-code-"), "panelcast.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    out.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
