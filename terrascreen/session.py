"""Session helpers shared by jobs: checkpoint folder and a local session."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage named by the session's
    ``spark.checkpoint.dir`` setting. Only a local-mode session without that
    setting gets a fresh private folder, since its executors share one disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running "
                "iterative jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="terrascreen-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def local_session(app: str = "terrascreen", cores: str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in a local session's Python workers, once per application.

    Jobs use Arrow UDFs and ``mapInPandas`` functions defined here, which the
    workers import by module name. In local mode the package folder is zipped
    on this machine and added with ``addPyFile``. A cluster deployment ships
    the package itself (``--py-files`` or an installed wheel), so nothing is
    done there.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="terrascreen-pkg-")
    archive = shutil.make_archive(os.path.join(out, "terrascreen"), "zip", os.path.dirname(pkg), os.path.basename(pkg))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def stored(df: DataFrame, label: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but the rows are computed
    once (an RDD checkpoint computes them for its count and again for its
    write) and nested geometry is stored column by column, so later readers
    also get column pruning. The folder is the shared one named by
    ``spark.checkpoint.dir``, so a lost executor costs a re-read.

    ``settings`` hold for the session only while the rows are computed.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/tables/{label}-{uuid.uuid4().hex}"
    before = {name: spark.conf.get(name) for name in settings or {}}
    try:
        for name, value in (settings or {}).items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    out = spark.read.parquet(path)
    # A small table reads back as one split; spread it so the next stage keeps every core busy.
    cores = spark.sparkContext.defaultParallelism
    if out.rdd.getNumPartitions() < cores:
        out = out.repartition(cores)
    return out
