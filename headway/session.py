"""Session settings the jobs rely on, and where they write their tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    All feed times are UTC instants; date, hour and window bounds must not
    move with the zone of whoever runs the job.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables the jobs write, stream checkpoints and lineage cuts all live
    under it, so a lost executor never takes job state with it. When the
    setting is absent and Spark runs in local mode (tests, a laptop), a
    fresh folder is made and registered; on a cluster the setting is required.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote session has no local context to fall back on
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    master = (context.master if context is not None else "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder every executor can reach; "
            "headway writes its tables and stream checkpoints there."
        )
    folder = tempfile.mkdtemp(prefix="headway-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(_CHECKPOINT_KEY, folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder path, unique to this run, for one job's outputs."""
    return f"{shared_dir(spark)}/headway/{label}-{uuid.uuid4().hex[:12]}"


def tables_dir(spark: SparkSession, data_dir: str) -> str:
    """The fixed place of the tables that jobs over ``data_dir`` keep, the same in every process."""
    source = data_dir.rstrip("/")
    return f"{shared_dir(spark)}/headway/tables/{source.rsplit('/', 1)[-1]}-{hashlib.md5(source.encode()).hexdigest()[:12]}"
