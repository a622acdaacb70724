"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Reports bucket times in the store's zone; storage and the session stay in UTC.
REPORT_ZONE = "Asia/Novosibirsk"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' results depend on.

    Local-time expressions (``from_utc_timestamp`` then ``to_date``/``hour``)
    read the shifted value in the session zone, so the session must be UTC.
    Written timestamps use INT64 micros so Parquet keeps min/max statistics
    and date filters can skip row groups.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or an already set context folder).  Only
    when neither is set in a local session, as in tests, a fresh folder is made
    and registered; a cluster session without the setting is refused, since a
    machine-local folder would not survive the loss of an executor.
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
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="shortfall-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` in the shared folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/shortfall-runs/{job}-{uuid.uuid4().hex[:12]}"
