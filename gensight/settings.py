"""Where jobs write: the output store root and the checkpoint folder.

Nothing here hard-codes a machine-local folder. The store root comes from the
caller, else from ``spark.gensight.store`` in the session conf, else from Spark's
``spark.sql.warehouse.dir``. Each job run without an explicit output folder
gets a fresh sub-folder, so two runs never mix their tables or stream
checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.gensight.store"


def store_root(spark: SparkSession) -> str:
    """The shared folder that job outputs go under."""
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = root.rstrip("/") + "/gensight"
    return root.rstrip("/")


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the store root."""
    return f"{store_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else fresh_run_dir(spark, job)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, one is set under the store root, which is a
    shared location too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{store_root(spark)}/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop FS)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def recommended_conf(total_input_bytes: int | None = None) -> dict[str, str]:
    """Session settings these jobs are planned for (the library sets none itself).

    AQE re-plans joins from runtime sizes, coalesces small shuffle partitions
    and splits skewed join partitions; scans read 256 MB splits. With
    ``total_input_bytes``, the initial shuffle partition count targets about
    256 MB per partition before AQE coalescing.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if total_input_bytes:
        parts = max(200, int(total_input_bytes // (256 * 1024 * 1024)))
        conf["spark.sql.shuffle.partitions"] = str(parts)
    return conf
