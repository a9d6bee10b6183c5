"""Document lengths from flat token files that have no index.

A stream of token ids, with a separator after each document, is cut into files at any place.
Spark reads each file in ranges, and each range in blocks that are searched for separators as one
array. Documents that run over the end of a block or file are put together by a prefix scan over a
few numbers for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicewise.llm.common import settled

#: Bytes of a block, about; tasks hold one at a time.
BLOCK_BYTES = 8 << 20
#: Bytes of the records that Spark reads, at most.
RECORD_BYTES = 1024


def segments(content: bytes, separator: int, dtype: str) -> np.ndarray:
    """Numbers of tokens before, between and after the separators."""
    ids = np.frombuffer(content, dtype)
    return np.diff(np.flatnonzero(ids == separator), prepend=-1, append=len(ids)) - 1


def _records(spark: SparkSession, folder: str, width: int) -> DataFrame:
    """``path, at, value``: the files' bytes in order, each partition from one range of one file.

    ``path`` and the range's first byte ``at`` stand on its first record only. Spark reads records
    of equal lengths, so each file gets the longest that divides its size, a token's ``width`` at
    least. Files with records of one length are read together.
    """
    files: dict[int, list[str]] = {}
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    for path, size in listed.filter("length > 0").collect():
        if size % width:
            raise ValueError(f"{path} ends within a token of {width} bytes")
        longest = max(n for n in range(width, max(RECORD_BYTES, width) + 1, width) if size % n == 0)
        files.setdefault(longest, []).append(path)
    context, binary = spark.sparkContext._jsc.sc(), spark.sparkContext._jvm.org.apache.spark.sql.Encoders.BINARY()
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    found = spark.createDataFrame([], "path string, at long, value binary")
    for length, paths in files.items():
        records = context.binaryRecords(",".join(paths), length, context.hadoopConfiguration())
        values = DataFrame(spark._jsparkSession.createDataset(records, binary).toDF(), spark)
        found = found.union(values.select(
            F.when(first, F.input_file_name()).alias("path"), F.when(first, F.input_file_block_start()).alias("at"), "value"
        ))
    return found


def document_lengths(spark: SparkSession, folder: str, separator: int = 0, dtype: str = "<u2",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document: ``stream, document`` (its place in the stream), ``start, n_tokens``.

    A stream is the files of one folder below ``folder``, or of itself, in order of their names.
    ``start`` counts the ids before the document, separators included; ``n_tokens`` leaves
    them out. Ids after the last separator are a document too; two separators in a row hold an
    empty one. Files can have any size, as no task reads more than a range of one.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, at, held = None, 0, bytearray()

        def block() -> pa.RecordBatch:
            lengths = pa.array([segments(bytes(held), separator, dtype)], pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([at], pa.int64()), lengths], ["path", "at", "lengths"])

        for batch in batches:
            if path is None and batch.num_rows:
                path, at = batch.column(0)[0].as_py(), batch.column(1)[0].as_py()
            held += b"".join(batch.column(2).to_pylist())
            if len(held) >= block_bytes:
                yield block()
                at += len(held)
                held.clear()
        if held:
            yield block()

    records = _records(spark, folder, np.dtype(dtype).itemsize)
    found = settled(records.mapInArrow(blocks, "path string, at long, lengths array<long>"))
    measured = found.withColumns({
        "stream": F.regexp_replace("path", "/[^/]*$", ""),
        "ends": F.size("lengths") - 1,
        "tail": F.element_at("lengths", -1),
        "ids": F.aggregate("lengths", F.lit(-1).cast("long"), lambda total, n: total + n + 1),
    })
    # One row of numbers for each block; the arrays stay out of the scan.
    numbers = measured.select("stream", "path", "at", "ends", "tail", "ids")
    in_order = Window.partitionBy("stream").orderBy("path", "at")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    runs = numbers.withColumns({
        "documents": F.coalesce(F.sum("ends").over(before), F.lit(0)),
        "ids_before": F.coalesce(F.sum("ids").over(before), F.lit(0)),
        "last": F.lead("path").over(in_order).isNull(),
    })
    # Blocks between two ends share the number of documents before them; their tails add up.
    open_run = Window.partitionBy("stream", "closed").orderBy("path", "at").rowsBetween(Window.unboundedPreceding, 0)
    carried = runs.withColumn("closed", F.col("documents") + F.col("ends")).withColumn("open", F.sum("tail").over(open_run))
    carried = carried.withColumn("carry", F.coalesce(F.lag("open").over(in_order), F.lit(0)))
    pieces = found.join(carried, ["path", "at"]).select(
        "stream", "documents", "ids_before", "carry", "ends", "last", "lengths", F.posexplode("lengths").alias("k", "n")
    )
    first = F.col("k") == 0
    length = F.col("n") + F.when(first, F.col("carry")).otherwise(0)
    whole = (F.col("k") < F.col("ends")) | (F.col("last") & (length > 0))
    behind = F.sum(F.col("n") + 1).over(Window.partitionBy("stream", "ids_before", "documents").orderBy("k").rowsBetween(Window.unboundedPreceding, -1))
    return pieces.drop("lengths").withColumn("behind", F.coalesce(behind, F.lit(0))).filter(whole).select(
        "stream", (F.col("documents") + F.col("k")).alias("document"),
        (F.col("ids_before") + F.col("behind") - F.when(first, F.col("carry")).otherwise(0)).alias("start"),
        length.alias("n_tokens"),
    )
