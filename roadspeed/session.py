"""Session settings and shared storage locations for roadspeed jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for all date and time text, adaptive execution so
# that shuffles coalesce and skewed join partitions split at run time, Arrow batches
# for the few Python steps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "roadspeed",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for roadspeed jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings roadspeed needs to a session it was handed."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# Session option naming the folder for job state and outputs; defaults to the
# cluster-shared ``spark.checkpoint.dir``.
JOBS_ROOT_KEY = "roadspeed.jobs.root"


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder jobs keep their checkpoints and output tables in.

    ``roadspeed.jobs.root`` when set, else ``spark.checkpoint.dir``: any executor and
    any later run of the same job can read it.
    """
    root = (spark.conf.get(JOBS_ROOT_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example hdfs:///checkpoints) before running roadspeed jobs")
    return root.rstrip("/")


def written_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared folder by all later steps."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/steps")
    return df.checkpoint()


# Version of the on-disk layout of job state and outputs; state written under another
# layout is never resumed.
STATE_LAYOUT = "layout-3"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one job's durable state and output under the shared root.

    The folder is keyed by the job name and the input locations, so rerunning a job
    over the same inputs finds its own checkpoint and ledger again, while the same
    job over other inputs keeps separate state.
    """
    key = hashlib.sha1("\n".join(os.path.abspath(p) if "://" not in p else p
                                 for p in inputs).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/roadspeed/{STATE_LAYOUT}/{job}/{key}"
