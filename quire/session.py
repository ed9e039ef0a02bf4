"""Session and shared-folder helpers.

Jobs that must cut lineage or store intermediate datasets use the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be reachable from
every executor (HDFS, an object store or a shared mount). Only a local-mode
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "quire", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on: it coalesces small shuffle partitions, splits skewed join
    partitions and turns a join into a broadcast join only when the runtime
    size of a side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    Streams whose state grows large (seen ids, per-key dialogue progress over
    many keys) should set ``spark.sql.streaming.stateStore.providerClass`` to
    the RocksDB provider through ``extra_conf``; for small state the default
    store starts faster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set up on first use.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, only a
    local-mode session may fall back to a fresh temporary folder; on a cluster
    that would be machine-local, so the call fails instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quire-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder for one job's datasets."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Functions run by Arrow UDFs, ``mapInPandas`` or state functions are
    pickled by reference to their module, so executors must be able to import
    it. The package is zipped once per application and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="quire-pyfiles-"), "quire.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
