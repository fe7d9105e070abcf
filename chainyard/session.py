"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs that stage data or write outputs take their folders from the session:
``spark.checkpoint.dir`` names the shared folder of the cluster. A session
without one gets a fresh local folder only when it runs in local mode; on a
cluster the setting is required, because a machine-local folder would not be
visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.chainyard.workDir"


def local_session(app: str = "chainyard", cores: int = 8, shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local[cores] session with the settings the jobs assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up when the setting is absent.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context). Only
    a local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="chainyard-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's intermediate rows, under the shared work root.

    The root is ``spark.chainyard.workDir`` when set, else a folder beside the
    session's checkpoints. Every call returns a new, unused path.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/chainyard-work"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str) -> str:
    """The folder of an output that later runs replace: the same path in every session with the same settings.

    It lies under ``spark.chainyard.workDir`` when set, else under
    ``spark.checkpoint.dir``. A local session without either keeps its outputs
    beside its own checkpoints.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    return f"{(root or checkpoint_dir(spark)).rstrip('/')}/chainyard-outputs/{name}"


def run_together(tasks, workers: int = 8) -> list:
    """Run independent Spark actions from driver threads, so their jobs share the cluster.

    Each task is a function of no arguments that triggers its own job(s);
    results come back in task order, and the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
