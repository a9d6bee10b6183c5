"""Helpers that the corpus operators share."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.sources.storage import shared_dir

#: A word is a run of characters other than blanks, tabs and line ends. ``bytes.split()``
#: cuts at exactly these characters, and ``bytes.lower()`` lower-cases exactly A to Z.
BLANKS = r"[\x20\x09-\x0D]+"

#: Bytes up to which a table is sent to every executor instead of being shuffled.
BROADCAST_BYTES = 16 << 20

#: Rows that a task turns into Python objects at once. Arrow batches of long texts are much larger.
READ_ROWS = 256


_shared: set[str] = set()


def share_library(spark: SparkSession) -> None:
    """Lets Python workers import this package, also those of machines and sessions that started without it.

    Spark hands the archive out from the driver; no other machine reads the folder that it is made in.
    """
    context, package = spark.sparkContext, Path(__file__).parents[1]
    if context.applicationId not in _shared:
        _shared.add(context.applicationId)
        path = f"{tempfile.mkdtemp(prefix='slicewise-')}/{package.name}.zip"
        with zipfile.ZipFile(path, "w") as archive:
            for file in package.rglob("*.py"):
                archive.write(file, file.relative_to(package.parent))
        context.addPyFile(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df``, computed once into the shared checkpoint folder, where lost executors can't take it.

    A checkpoint also keeps the conditions that Spark infers for its rows. They multiply from
    step to step of an iteration, until planning takes longer than the work, so they are left out.
    """
    spark, inferred = df.sparkSession, "spark.sql.constraintPropagation.enabled"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    before = spark.conf.get(inferred)
    spark.conf.set(inferred, "false")
    try:
        # A new frame, as the conditions of one that has been planned are already there.
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(inferred, before)


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes; a null text is empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def word_count(column: str = "text") -> Column:
    words = F.split(F.coalesce(F.col(column), F.lit("")), BLANKS)
    return F.size(F.array_remove(words, "")).cast("long")


def join_small(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of ``rows`` with the aggregated, settled ``table`` on null-safe ``keys``.

    ``table`` has one row for each key. It is measured first: up to BROADCAST_BYTES it goes
    to every executor, so that ``rows`` are not moved; beyond that Spark shuffles both sides
    and splits skewed keys.
    """
    length = sum((F.coalesce(F.length(F.col(k).cast("string")), F.lit(0)) for k in keys), F.lit(0))
    size = table.agg(F.sum(length * 4 + 32 * len(table.columns))).first()[0] or 0
    right = table.select(*(F.col(k).alias(f"_{k}") for k in keys), *(c for c in table.columns if c not in keys))
    same = F.lit(True)
    for k in keys:
        same = same & rows[k].eqNullSafe(right[f"_{k}"])
    if size <= BROADCAST_BYTES:
        right = F.broadcast(right)
    return rows.join(right, same, "left").drop(*(f"_{k}" for k in keys))


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``READ_ROWS`` at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, READ_ROWS):
            yield batch.slice(at, READ_ROWS)


def map_rows(df: DataFrame, rows: Callable[[Iterator[dict]], Iterator[tuple]], schema: str,
             batch_rows: int = 4096) -> DataFrame:
    """Runs ``rows`` over each partition, from columns as lists to tuples in the order of ``schema``.

    ``rows`` gets an iterator of ``{column: list}``, each of at most ``READ_ROWS`` rows, and yields
    result tuples, which are sent back in batches of at most ``batch_rows``.
    """
    arrow = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in rows({n: b.column(n).to_pylist() for n in b.schema.names} for b in small_parts(batches)):
            held.append(row)
            if len(held) >= batch_rows:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema
    )


def _arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
