"""Session settings and the shared work folder.

Jobs that write intermediate or output tables (labelled sinks, upserted
tables, streaming checkpoints) put them under the folder that the cluster
names in ``spark.checkpoint.dir``.  That folder is shared by all executors,
so a lost executor never takes job state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins and splits
# skewed shuffle partitions at run time; the RocksDB provider keeps streaming
# state off the JVM heap and is required by transformWithStateInPandas.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def ensure_rocksdb_state(spark: SparkSession) -> None:
    """``transformWithStateInPandas`` keeps several column families per
    operator, which only the RocksDB state store supports.  Switch a session
    that still uses the default provider; a session already on another
    provider is left as it is.  The provider of an existing checkpoint is
    recorded in it, so this affects new queries only."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store or HDFS path)")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/eventide/{job}/{uuid.uuid4().hex}"
