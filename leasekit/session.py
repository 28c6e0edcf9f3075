"""Session settings and the shared work folder.

Jobs that must persist intermediate state (streams, state tables, lineage
cuts) write below the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private scratch folder, the way tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at run time, splits skewed join partitions, and the UTC
# session zone makes fetch days and month dates stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "leasekit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``; a local session without one gets a fresh
    private folder.  A cluster session without one is an error, since a
    machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="leasekit-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/leasekit/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local one)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SIZE_CHECKS: dict[tuple, bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a dimension only after checking it is small.

    The check reads at most ``max_rows + 1`` rows; a larger table is returned
    as is and joins by shuffle.  The answer is remembered per plan, input
    files and limit (a rewritten table has new part files), so a job that
    joins the same fixed table several times checks it once.
    """
    key = (id(df.sparkSession), df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df
