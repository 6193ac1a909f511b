"""Session settings and shared work folders.

Jobs that write files (sinks, the warehouse build, catalog tables, streaming
checkpoints) write under the shared folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder is on shared storage, so
files written there survive the loss of any executor. When the setting is
absent (a developer laptop), the session's warehouse folder is used instead
and registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse jobs rely on: adaptive execution re-plans joins and
# shuffle sizes at runtime and splits skewed join partitions; timestamps are
# kept in UTC so text and files round-trip without zone shifts.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "clinistar",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the warehouse's recommended settings.

    ``driver_memory`` matters in local mode, where tasks run inside the driver.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session.

    Reads ``spark.checkpoint.dir``; falls back to the warehouse folder (and
    registers it as the checkpoint folder) only when the setting is unset.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = warehouse.rstrip("/") + "/_clinistar_shared"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/clinistar/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs only the step that was running.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible URI)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent zero-argument callables on a few driver threads; returns name -> result.

    Each callable submits its own Spark jobs; Spark schedules jobs from several
    threads onto the same executors, so small jobs (writing many modest
    tables) overlap instead of queueing. The first failure is raised after
    all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
