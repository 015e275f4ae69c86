"""Session defaults and the shared working folder.

Jobs that must write intermediate or output tables (stream sinks, CSV
round trips, lineage cuts) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a lost
executor never loses a written table.  The library only reads the setting;
callers such as tests set it when it is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock, adaptive execution with
# skew-join splitting and partition coalescing sized by bytes (not by the
# number of cores), and Arrow for pandas transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
# Added on clusters: streaming state in RocksDB, so state larger than
# executor memory spills to local disk (its start-up cost per state
# partition does not pay off on small inputs).
CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``cluster`` adds the settings meant for large inputs (``CLUSTER_CONF``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if cluster:
        conf.update(CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: writing job state to a
    machine-local folder would not survive the loss of that machine.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/tessera/{purpose}/{uuid.uuid4().hex}"
