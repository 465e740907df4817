"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: adaptive execution re-plans joins and
# splits skewed partitions at runtime, and dates are computed in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # keep the state of streams on disk, not in executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # let Spark delete checkpoint files of datasets that are no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "martline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` empty so spark-submit decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write below it. It is read from
    the session. Only a single-machine session (``local`` master) without the
    setting gets a fresh folder of its own, since there the machine's disk is
    the whole cluster; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder")
        path = tempfile.mkdtemp(prefix="martline-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/run-{uuid.uuid4().hex}"


def target_partitions(spark: SparkSession) -> int:
    """Partition count for explicit repartitions: the cluster's shuffle setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts lineage like a checkpoint, but later readers load only the columns they use,
    compressed.
    """
    path = f"{new_run_dir(df.sparkSession, purpose)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, purpose: str, name: str) -> DataFrame:
    """``df`` with a number of its own for each row in ``name``, stored so that it stays the same."""
    return staged(df.withColumn(name, F.monotonically_increasing_id()), purpose)
