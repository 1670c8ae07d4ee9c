"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (raw times carry no zone), casts
# that fail on bad values instead of dropping them,
# adaptive execution for runtime re-planning and skew splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Day-partitioned tables have many small folders: list several per task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to a session (idempotent)."""
    for k, v in JOB_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("dimstack")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Intermediate tables, snapshot history and streaming checkpoints live
    under it, so they survive the loss of any executor.  The folder comes
    from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory).  Only a local-mode session without either gets a fresh
    folder of its own, since there every executor shares the machine."""
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        import tempfile

        d = tempfile.mkdtemp(prefix="dimstack-")
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() uses the context's folder: point it at the
        # same shared place.
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder (a reliable
    checkpoint: it survives the loss of executors) and continue from it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/dimstack/{name}-{uuid.uuid4().hex[:12]}"
