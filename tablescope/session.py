"""Session helpers: a sensible local session, the shared output folder, shipping the package."""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[int] = set()
_ZIP_PATH: str | None = None


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tablescope") -> SparkSession:
    """A session configured the way the operators expect (UTC, AQE on, UI off)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and written intermediate tables go here. When the setting is absent
    (a local session, a test), a fresh folder is made and registered as the checkpoint
    directory, so later calls in the same session agree on it.
    """
    sc = spark.sparkContext
    with _LOCK:
        current = sc.getCheckpointDir()
        if current:
            return current
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            try:
                configured = spark.conf.get("spark.checkpoint.dir", None)
            except Exception:
                configured = None
        if not configured:
            configured = tempfile.mkdtemp(prefix="tablescope-")
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for tables a job writes."""
    base = shared_dir(spark).rstrip("/")
    return "/".join([base, "tablescope", *parts])


def ship_package(spark: SparkSession) -> None:
    """Make ``tablescope`` importable on executors (needed by the pandas UDF operators)."""
    global _ZIP_PATH
    sc = spark.sparkContext
    with _LOCK:
        if id(sc) in _SHIPPED:
            return
        if _ZIP_PATH is None:
            pkg_dir = os.path.dirname(os.path.abspath(__file__))
            root = os.path.dirname(pkg_dir)
            fd, path = tempfile.mkstemp(prefix="tablescope-", suffix=".zip")
            os.close(fd)
            with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
                for dirpath, _, files in os.walk(pkg_dir):
                    if "__pycache__" in dirpath:
                        continue
                    for name in files:
                        if name.endswith((".py", ".sql")):
                            full = os.path.join(dirpath, name)
                            zf.write(full, os.path.relpath(full, root))
            _ZIP_PATH = path
        sc.addPyFile(_ZIP_PATH)
        _SHIPPED.add(id(sc))


def python_parallelism(spark: SparkSession) -> int:
    """Partitions for CPU-heavy pandas stages: at least the cluster's default parallelism.

    Grouped pandas stages are repartitioned to this explicitly, because adaptive execution
    would otherwise merge their small shuffle input into very few tasks.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle)
