"""Session settings shared by the jobs.

Jobs never pick storage on their own: scratch tables, lake snapshots written by the
path-level jobs and streaming checkpoints live under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Parquet closes a row group at this size and looks at it from the first row on. By default it
#: keeps at least 100 rows together, which takes gigabytes where each row holds a block of texts.
ROW_GROUPS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}
#: Session key that pins the run date used by look-back windows and forecasts.
AS_OF_CONF = "crmlake.as_of"


def build_session(app_name: str = "crmlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins at runtime (broadcasting lookups that turn out small, splitting
    skewed partitions such as the hot enterprise account), the session clock is UTC so
    wall-clock timestamps read from ISO text are stored unchanged, and the web UI is off.
    Python call-site capture for DataFrame errors is off: it costs several JVM round trips
    per API call, which dominates building the wide report plans. Whole-stage code
    generation is allowed up to 1000 fields, so the 122- and 166-column exports and the
    105- and 180-column reports are compiled instead of interpreted row by row.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.maxFields": "1000",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write (``spark.checkpoint.dir``).

    When the setting is absent on a local master a new temporary folder is created and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running crmlake jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crmlake-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the workspace for one run of one job."""
    return os.path.join(workspace_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the shared workspace and read it back.

    Later stages then read files instead of repeating the work, also after an executor is
    lost, and every reader sees the same rows.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.options(**ROW_GROUPS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
