"""The shared work folder of a session, and shipping this package to workers."""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[str, str] = {}
_SHIPPED: set[str] = set()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job tables.

    Uses the session's ``spark.checkpoint.dir``. A local run without one gets a fresh folder
    for this application; on a cluster that would be out of the executors' sight, so there
    the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_WORK:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        _LOCAL_WORK[app] = tempfile.mkdtemp(prefix="closingbook-")
        sc.setCheckpointDir(_LOCAL_WORK[app])
    return _LOCAL_WORK[app]


def job_path(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Path of a job's table or checkpoint under the shared work folder.

    ``fresh`` adds a unique suffix so a run never reuses another run's state.
    """
    base = work_dir(spark)
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{base}/{name}{suffix}"


def _located(spark: SparkSession, path: str):
    """The file system of a path, whichever Spark reads, and the path in its terms."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    system, target = _located(spark, path)
    return system.exists(target)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a file or folder within its file system."""
    system, source = _located(spark, path)
    if not system.rename(source, _located(spark, to)[1]):
        raise OSError(f"could not move {path} to {to}")


def input_tag(root: str) -> str:
    """Short name of an input folder; local paths count as absolute, other addresses as they are."""
    full = root if "://" in root else os.path.abspath(root)
    return hashlib.sha1(full.rstrip("/").encode()).hexdigest()[:12]


def ship_code_to_workers(spark: SparkSession) -> None:
    """Send this package to the workers, once for each application.

    Local and ad hoc clusters then need no installed copy of it there.
    """
    sc = spark.sparkContext
    if sc.applicationId not in _SHIPPED:
        package = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.mkdtemp(prefix="closingbook-code-")
        sc.addPyFile(shutil.make_archive(f"{folder}/closingbook", "zip", os.path.dirname(package), os.path.basename(package)))
        _SHIPPED.add(sc.applicationId)
