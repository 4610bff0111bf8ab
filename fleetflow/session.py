"""Session construction and the shared folders jobs write to.

Jobs never pick a machine-local folder on a cluster. Their output root is, in order:

1. the Spark setting ``fleetflow.output.dir``;
2. a ``fleetflow`` folder under the session's ``spark.checkpoint.dir``.

If neither is set and the master is local (tests, a laptop), a fresh temporary folder is
made and registered as the checkpoint directory. On a cluster, the job refuses to start
without a shared folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "fleetflow.output.dir"


def build_session(master: str = "local[*]", app_name: str = "fleetflow",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job assumes: UTC, AQE, no UI. The number of shuffle
    partitions stays the cluster's own unless one is given."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetflow-ckpt-"))
    return sc.getCheckpointDir()


def materialised(df: DataFrame) -> DataFrame:
    """The rows written to the checkpoint folder, to be read more than once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/fleetflow"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


_SHIPPED_CONF = "fleetflow.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``fleetflow`` importable by Python workers (as ``--py-files`` would).

    Jobs that run Python on executors (grouped pandas functions, stateful streams) call
    this once per session; it zips the installed package and adds it with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import shutil
    from pathlib import Path

    package_dir = Path(__file__).resolve().parent
    archive_base = Path(tempfile.mkdtemp(prefix="fleetflow-pkg-")) / "fleetflow"
    archive = shutil.make_archive(str(archive_base), "zip", root_dir=package_dir.parent,
                                  base_dir=package_dir.name)
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
