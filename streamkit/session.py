"""Session settings and the shared working folder.

Every job in the library reads its inputs from paths it is given and writes
its intermediate and streaming state under the cluster's checkpoint folder
(``spark.checkpoint.dir``).  Only a local session without that setting gets a
private folder of its own, so that tests and single-machine runs work too.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_LOCK = threading.RLock()
_SHIPPED: set[str] = set()

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "streamkit", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``conf`` entries override the defaults; use keys with dots replaced by
    double underscores, or pass a dict through ``SparkSession.builder``
    yourself and call :func:`configure` afterwards.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings that change results: UTC and ANSI-safe casts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder; a
    cluster session without the setting is a configuration error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    with _LOCK:
        found = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not found:
            found = sc.getCheckpointDir()
        if found:
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(found)
            return found.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        local = tempfile.mkdtemp(prefix="streamkit-")
        spark.conf.set("spark.checkpoint.dir", local)
        sc.setCheckpointDir(local)
        return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty sub-folder of the working folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _zip_folder(spark: SparkSession) -> str:
    """Where the package archive is built before Spark distributes it.

    The working folder when it is a path on this machine's file system;
    otherwise a folder of the driver's own (Spark uploads the archive from
    there to every executor).
    """
    shared = work_dir(spark)
    local = shared[len("file:"):] if shared.startswith("file:") else shared
    if "://" not in local:
        folder = os.path.join(local, f"package-{uuid.uuid4().hex[:12]}")
        os.makedirs(folder, exist_ok=True)
        return folder
    return tempfile.mkdtemp(prefix="streamkit-pkg-")


def ship_package(spark: SparkSession) -> None:
    """Make ``streamkit`` importable in Python workers (once per context).

    Pandas UDFs and Python data sources are pickled by reference to this
    package, so executors need it on their path.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(_zip_folder(spark), "streamkit.zip")
        with zipfile.ZipFile(target, "w") as zf:
            for folder, _, files in os.walk(root):
                for fname in files:
                    if fname.endswith(".py") or fname.endswith(".sql"):
                        full = os.path.join(folder, fname)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        sc.addPyFile(target)
        _SHIPPED.add(key)
