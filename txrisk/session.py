"""Session settings and the shared working folder.

All jobs compute calendar parts (hour, weekday, month) and parse event times
in UTC, so ``ensure_utc`` pins the session time zone.  Jobs that persist
intermediate tables, models, run logs or streaming checkpoints write them
under the folder named by ``spark.checkpoint.dir``, which on a cluster is a
shared file system path visible to every executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_SHIPPED: set[str] = set()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (event times are UTC by definition)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting (a laptop, a test) gets a fresh
    temporary folder of its own.  On a cluster the setting is required: jobs
    never fall back to a machine-local folder there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder for "
                "intermediate tables, models and streaming checkpoints")
        root = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_key(data_dir: str) -> str:
    """Short stable key for a data folder, used to keep per-dataset outputs apart."""
    norm = data_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path under the shared folder for outputs derived from ``data_dir``."""
    return "/".join([checkpoint_root(spark), "txrisk", dataset_key(data_dir), *parts])


def ship_package(spark: SparkSession) -> None:
    """Make ``txrisk`` importable in Python workers (pandas UDF kernels).

    Zips the installed package once per session into a file of the driver's
    own and hands it to ``addPyFile``, from which every executor fetches it.
    """
    context_id = spark.sparkContext.applicationId
    if context_id in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "txrisk.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(context_id)


def build_session(master: str = "local[*]", app_name: str = "txrisk",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Convenience builder with the settings the jobs expect.

    Adaptive execution is on (partition coalescing and skew-join splitting),
    the UI is off, and the time zone is UTC.  ``checkpoint_dir`` sets
    ``spark.checkpoint.dir`` for a new session (tests, local runs); on a
    cluster leave it out so the cluster's own setting applies.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoint files of this application go away once unreferenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streaming state (seen request ids, current transaction versions)
        # grows with the data: keep it in RocksDB rather than on the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark
