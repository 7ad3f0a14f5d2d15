"""Session settings and storage locations.

All jobs read and write UTC: message times carry UTC offsets, and dates,
hours and dayparts are UTC dates and hours. ``use_utc`` pins the session time
zone before a job builds its plan.

Jobs that write tables or stream checkpoints need a folder that every executor
can reach. It is taken from the session: ``stormfare.storage.root`` when set,
else ``spark.checkpoint.dir`` (the shared folder a cluster names for
checkpoints). A local session that sets neither writes beside the SQL warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORAGE_ROOT_KEY = "stormfare.storage.root"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def bound_batches(spark: SparkSession) -> None:
    """Have rows go to Python workers in batches of about ``BATCH_BYTES``, unless the session sets their size.

    Spark counts rows alone otherwise, so that a batch of long texts takes much memory on both sides.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, str(BATCH_BYTES))


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def storage_root(spark: SparkSession) -> str:
    """Base folder for tables and stream checkpoints written by jobs."""
    root = _conf(spark, STORAGE_ROOT_KEY)
    if root:
        return root.rstrip("/")
    configured = _conf(spark, CHECKPOINT_DIR_KEY)
    if configured:
        return configured.rstrip("/") + "/stormfare"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {STORAGE_ROOT_KEY} or {CHECKPOINT_DIR_KEY} to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/stormfare"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "stormfare", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
