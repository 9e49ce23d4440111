"""Session helpers: where jobs keep intermediate and output tables, and the
settings the jobs are tuned for.

Jobs never pick a machine-local folder.  Intermediate tables, stream
checkpoints and job outputs live under the shared folder that the cluster names
in ``spark.checkpoint.dir``; each run takes a fresh
sub-folder, except jobs that continue what an earlier run left.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings the plans are designed for.  Adaptive execution re-plans joins from
# runtime sizes (small sides become broadcasts only when measured small),
# coalesces shuffle partitions and splits skewed join partitions such as the
# bulk-import reader's.  Stream state (one entry per reader-book pair, reader or
# book) lives in RocksDB so that it may outgrow executor memory.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job must not fall back to a folder that
    only one machine can see."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/shelfwise/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it
    back: later steps start from files that outlive lost executors."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_folder(spark: SparkSession, job: str, *keys: str) -> str:
    """The folder of ``job`` for these keys (such as its data folder): the same one in
    every run, in this Spark application or another."""
    digest = hashlib.sha256("|".join(key.rstrip("/") for key in keys).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/shelfwise/{job}/{digest}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def side_by_side(spark: SparkSession, work: Callable, items: Iterable, at_once: int = 4) -> list:
    """``work(item)`` for every item, in order.  Spark runs the jobs of up to ``at_once``
    items at a time, so that one's small last stages don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]]
