"""Session helpers: a tuned session builder and the shared work folder.

Jobs that must write tables or cut lineage use the folder named by the cluster in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
private folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "12g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "mailrisk",
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a new private folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = os.path.dirname(current.get().rstrip("/")) or current.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running mailrisk jobs")
        root = tempfile.mkdtemp(prefix="mailrisk-")
        spark.conf.set("spark.checkpoint.dir", root)
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run's output."""
    return os.path.join(checkpoint_root(spark), "mailrisk", f"{name}-{uuid.uuid4().hex[:12]}")


def stable_path(spark: SparkSession, name: str, folder: str) -> str:
    """The folder under the shared root where every run of ``name`` over the tables of ``folder`` finds its work again."""
    fs, place = _fs(spark, folder)
    mark = hashlib.sha256(str(fs.makeQualified(place)).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "mailrisk", f"{name}-{mark}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))
