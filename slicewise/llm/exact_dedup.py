"""Exact deduplication of documents by recipes of content-defined chunks.

Texts are equal when they are identical after lower-casing A to Z. Each text is cut where a
rolling hash of its last 32 bytes says so, hence at the same places wherever the same text
stands. Chunks are deduplicated first: an identifier is trusted once no two different chunks
have it. Documents are then compared by their ordered lists of identifiers, 16 bytes for
some thousand bytes of text, so long texts are not moved again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.llm.common import map_rows, settled, text_bytes

MIN_CHUNK, MAX_CHUNK = 2048, 65536
#: A cut follows each byte whose hash ends in 12 zero bits: about 4 KB after the least length.
CUT_BITS = np.uint32(0xFFF00000)
BLOCK = 1 << 20
_GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end; the same bytes give the same ends."""
    n = len(data)
    if n <= MIN_CHUNK:
        return [n]
    cuts = []
    for start in range(0, n, BLOCK):
        first = max(0, start - 31)
        h = _GEAR[np.frombuffer(data, np.uint8, min(n, start + BLOCK) - first, first)]
        for width in (1, 2, 4, 8, 16):  # the hash of the last 2, 4, ... 32 bytes
            h[width:] += h[:-width] << np.uint32(width)
        found = np.flatnonzero(h & CUT_BITS == 0) + first + 1
        cuts.append(found[found > start])
    cuts, ends, at = np.concatenate(cuts), [], 0
    while n - at > MIN_CHUNK:
        k = np.searchsorted(cuts, at + MIN_CHUNK)
        at = min(int(cuts[k]) if k < len(cuts) else n, at + MAX_CHUNK, n)
        ends.append(at)
    return ends if at == n else [*ends, n]


def chunks(data: bytes) -> Iterator[bytes]:
    at = 0
    for end in chunk_ends(data):
        yield data[at:end]
        at = end


def _identifier(chunk: bytes, width: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=width).digest()


def distinct_chunks(docs: DataFrame, width: int) -> DataFrame:
    """The distinct chunks of all texts as ``chunk_id, chunk``; each task sends a chunk once."""

    def rows(batches):
        for batch in batches:
            seen = {}
            for text in batch["text"]:
                for chunk in chunks(text.lower()):
                    seen.setdefault(chunk, None)
            for chunk in seen:
                yield _identifier(chunk, width), chunk

    found = map_rows(docs.select(text_bytes().alias("text")), rows, "chunk_id binary, chunk binary", 512)
    return found.distinct()


def recipes(docs: DataFrame, width: int = 16) -> DataFrame:
    """Each text of ``docs`` as its list of verified chunk identifiers, with its hashes.

    If two different chunks share an identifier, identifiers are made twice as long and
    checked again. ``row`` tells rows with the same doc_id apart.
    """
    while not distinct_chunks(docs, width).groupBy("chunk_id").count().filter("count > 1").isEmpty():
        width *= 2

    def rows(batches):
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                raw, text = hashlib.md5(text).hexdigest(), text.lower()
                yield (doc_id, b"".join(_identifier(c, width) for c in chunks(text)),
                       hashlib.sha256(text).hexdigest(), raw)

    found = map_rows(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), rows,
                     "doc_id long, recipe binary, text_sha256 string, text_md5 string")
    return settled(found.withColumn("row", F.monotonically_increasing_id()))


def exact_duplicates(docs: DataFrame, width: int = 16) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, keep_id, group_size, kept``
    and hashes: ``text_sha256`` of the lower-cased text, ``text_md5`` of the text as it is.

    Of equal texts the row with the largest doc_id is kept; of several such rows, or where all
    ids are null, one. Null texts are empty and equal to each other.
    """
    rows = recipes(docs, width)
    groups = rows.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size")
    )
    return rows.join(groups, "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "text_md5",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without all but one row of each text, columns unchanged.

    The decisions are joined by id and text hash, so texts move once. Only where whole rows
    repeat under one id, a further pass keeps one of them.
    """
    rows = exact_duplicates(docs)
    kept = settled(rows.filter("kept").select(_key("doc_id", F.col("text_md5"))))
    repeated = rows.groupBy(_key("doc_id", F.col("text_md5"))).count().filter("count > 1")
    marked = docs.withColumn("_key", _key("doc_id", F.md5(F.coalesce(F.col("text"), F.lit("")))))
    stay = marked.join(kept, "_key", "left_semi")
    if not repeated.isEmpty():
        stay = stay.dropDuplicates(["_key"])
    return stay.select(*docs.columns)


def _key(doc_id: str, digest: Column) -> Column:
    return F.concat_ws(":", F.coalesce(F.col(doc_id).cast("string"), F.lit("")), digest).alias("_key")
