"""Stream sources, exactly-once changelog sinks and their compaction.

Sinks are written from ``foreachBatch`` as a changelog partitioned by the
micro-batch id, with dynamic partition overwrite: when Spark replays a batch
after a failure, the batch's partition is replaced, not appended to, so every
batch lands exactly once.  Stateful aggregations run in update mode and emit
the full current value of each changed key, so the current table is the row of
each key from its latest batch (``latest_by_key``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.sources.raw import table_path
from slicewise.sources.schemas import RAW_SCHEMAS
from slicewise.sources.storage import dataset_dir, path_exists

# Files read per micro-batch; bounds the size of each batch on large backfills.
DEFAULT_MAX_FILES_PER_TRIGGER = 64

# Rows of a changelog that one task brings up to date, at most about this many on large changelogs.
ROWS_PER_TASK = 250_000


def stream_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{dataset_dir(spark, source_dir)}/streams/{name}"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_source(
    spark: SparkSession, source_dir: str, name: str, max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Read raw table ``name`` as a stream of files with its declared schema.

    A table stored as a folder of files is streamed file by file; a table stored
    as one file is streamed from its folder, filtered to that file name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
    path = table_path(source_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id`` of ``path``, replacing a replay."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def changelog_sink(path: str):
    """A ``foreachBatch`` function that appends each batch to the changelog at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return write


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All batches written to ``path`` (only those before ``before`` when given)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id long")
    # The schema is declared, as a changelog of empty batches has no file to take it from.
    df = spark.read.schema(schema + ", batch_id long").parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest_by_key(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch: the current table of a changelog."""
    log = read_batches(spark, path, schema)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    tasks = -(-log.count() // ROWS_PER_TASK)
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        log = log.repartition(tasks, *keys)  # so that tasks become more, not larger
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def run_available(stream: DataFrame, checkpoint: str, batch_fn, output_mode: str = "update") -> None:
    """Process everything available now, checkpointing progress and state, then stop.

    A rerun with the same checkpoint resumes after the last committed batch, so a
    stopped run never counts a file twice.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
