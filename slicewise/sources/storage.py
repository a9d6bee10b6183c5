"""Where derived tables and streaming state live, and how they are written.

Jobs write their tables under the shared folder that the cluster names in
``spark.checkpoint.dir``: it is reachable from every executor and survives the
loss of any of them.  Only when that setting is absent on a local session (as in
tests) does the library create a folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "written tables and checkpoints"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="slicewise-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_DIRS[app], "rdd-checkpoints"))
    return _LOCAL_DIRS[app]


def dataset_dir(spark: SparkSession, source_dir: str) -> str:
    """A stable folder under the shared folder for tables derived from ``source_dir``."""
    source = source_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source)) or "data"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{shared_dir(spark)}/slicewise/{tag}-{digest}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run wrote.

    Spark stages the files and commits them when the job succeeds, so a rerun or a
    restart after a stop replaces the table instead of appending to it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once into the checkpoint folder and read from there."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_dir(df.sparkSession)}/rdd-checkpoints")
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
