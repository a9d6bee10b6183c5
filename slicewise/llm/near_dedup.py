"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word pairs. One hash of each pair gives both a bin and a value;
the least value of each of 256 bins is the signature, and an empty bin takes the value of a
full one by a fixed random order (optimal densification). Six bins make a band; documents
that agree in a band share a bucket. Two documents with four fifths of their pairs in common
share one of the 42 bands in all but three of a million cases.

Candidate edges are star-shaped: each document of a bucket gets one edge, to the bucket's
least document. What these edges connect is a candidate group, and the full sets of a group
are compared where they lie together, so that pairs are never rows. Documents that are
connected already aren't compared again, and only the links that connect something leave a task.

A group with more hashes than a task should hold is cut into parts, and its most central
documents go to each part. They connect most of a large group of copies. What they leave
apart, and only that, is then compared with all parts, so no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.llm.common import BROADCAST_BYTES, map_rows, settled, small_parts, text_bytes
from slicewise.llm.components import components
from slicewise.llm.words import mix, run_hashes, word_hashes

SIMILAR_PERCENT = 80
SHINGLE_WORDS = 2
BINS, BAND_BINS = 256, 6
BANDS = BINS // BAND_BINS
#: Hashes of a candidate group, about, that a task holds at once.
PART_HASHES = 1 << 20
#: Central documents that go to each part of a larger group, at most.
CENTRES = 16

_random = np.random.default_rng(9)
#: In which order an empty bin (row) looks for a full one (column).
_ORDER = np.argsort(_random.random((BINS, BINS)), axis=1)
_TURN = np.argsort(_ORDER, axis=1).astype(np.uint16)
_BAND_FACTORS = _random.integers(1, 1 << 63, (BANDS, BAND_BINS), dtype=np.uint64) | np.uint64(1)


def shingles(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words; a shorter text is one run."""
    words = word_hashes(text.lower())
    found = run_hashes(words, min(width, len(words))) if len(words) else words
    found.sort()
    return found[np.diff(found, prepend=~found[:1]) != 0]


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least hash of each bin; an empty bin takes over that of the first full one in its order."""
    bins = (hashes >> np.uint64(56)).astype(np.intp)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full = bins[first]
    source = np.full(BINS, -1)
    source[full] = first
    own, empty = source.copy(), np.flatnonzero(source < 0)
    for turn in range(6):  # few are left then, and are looked up among all full bins at once
        source[empty] = own[_ORDER[empty, turn]]
        empty = empty[source[empty] < 0]
    if len(empty):
        source[empty] = first[_TURN[np.ix_(empty, full)].argmin(axis=1)]
    return hashes[source]


def bands(hashes: np.ndarray) -> np.ndarray:
    values = signature(hashes)[: BANDS * BAND_BINS].reshape(BANDS, BAND_BINS)
    return mix((values * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """One settled row for each row of ``docs``, with the set's size, identity and bands."""

    def rows(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text, width)
                yield (doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                       hashlib.md5(text).hexdigest(), bands(found).tolist() if len(found) else [])

    found = map_rows(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), rows,
                     "doc_id long, n_shingles long, set_id binary, text_md5 string, bands array<long>")
    return settled(found.withColumn("row", F.monotonically_increasing_id()))


def connecting_links(sets: list[np.ndarray], labels: np.ndarray, apart: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (as positions) between similar ``sets`` that connect different ``labels``, without spare ones.

    Pairs without a set that is ``apart`` are left out.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    _, words, uses = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True, return_counts=True)
    # A set needs most of its hashes in other sets to be similar to any.
    shared = uses[words] > 1
    held = np.add.reduceat(shared, np.cumsum(sizes[order]) - sizes[order], dtype=np.int64)
    hopeful = 100 * held >= percent * sizes[order]
    words = words[shared & np.repeat(hopeful, sizes[order])]
    order, held = order[hopeful], held[hopeful]
    sizes, labels, apart = sizes[order], labels[order], apart[order]
    starts = np.concatenate([[0], np.cumsum(held)])
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    own, links = np.zeros(len(uses), np.uint8), []
    for k, end in enumerate(ends):
        others = k + 1 + np.flatnonzero((labels[k + 1 : end] != labels[k]) & (apart[k + 1 : end] | apart[k]))
        if not len(others):
            continue
        mine = words[starts[k] : starts[k + 1]]
        own[mine] = 1
        if 8 * len(others) > end - k:
            found = own[words[starts[k + 1] : starts[end]]]
            common = np.add.reduceat(found, starts[k + 1 : end] - starts[k + 1], dtype=np.int64)[others - k - 1]
        else:
            common = np.array([np.count_nonzero(own[words[starts[j] : starts[j + 1]]]) for j in others])
        own[mine] = 0
        for j in others[100 * common >= percent * (sizes[k] + sizes[others] - common)]:
            if labels[j] != labels[k]:
                labels[labels == labels[j]] = labels[k]
                links.append((order[k], order[j]))
    return links


def _links(docs: DataFrame, dealt: DataFrame, percent: int, width: int) -> DataFrame:
    """``a, b``: links that connect nodes with different labels.

    ``dealt`` has ``text_md5, node, label, apart, places`` for each node; the node's full set goes
    to each of its places and is compared with the others there.
    """
    if dealt.count() * 96 <= BROADCAST_BYTES:
        dealt = F.broadcast(dealt)
    texts = docs.select(text_bytes().alias("text")).withColumn("text_md5", F.md5("text")).join(dealt, "text_md5")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies of a text
        for batch in small_parts(batches):
            new, sets = [], []
            for k, node in enumerate(batch.column("node").to_pylist()):
                if node not in seen:
                    seen.add(node)
                    new.append(k)
                    sets.append(shingles(batch.column("text")[k].as_py(), width).view(np.int64))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            hashes = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))
            rest = batch.select(["node", "label", "apart", "places"]).take(pa.array(new, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rest.columns, hashes], ["node", "label", "apart", "places", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, {}

        def links() -> pa.RecordBatch:
            nodes, found = list(held), []
            if len(nodes) > 1:
                labels, apart, sets = zip(*held.values())
                found = connecting_links(list(sets), np.array(labels), np.array(apart), percent)
            return pa.RecordBatch.from_arrays([pa.array([nodes[e[k]] for e in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("place", "node", "label", "apart"))
            for place, node, label, apart, hashes in zip(*columns, batch.column("hashes"), strict=True):
                if place != at:
                    yield links()
                    at, held = place, {}
                held[node] = label, apart, hashes.values.to_numpy()
        yield links()

    sets = texts.select("text", "node", "label", "apart", "places").mapInArrow(
        read, "node long, label long, apart boolean, places array<long>, hashes array<long>"
    )
    placed = sets.select(F.explode("places").alias("place"), "node", "label", "apart", "hashes")
    return settled(placed.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "a long, b long"))


def _place(*parts: Column | str) -> Column:
    return F.xxhash64("region", *parts)


def _part(parts: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), parts)


def _each(parts: str, place: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1), place)


def _connected(docs: DataFrame, nodes: DataFrame, percent: int, width: int) -> DataFrame:
    """``node, root`` for each of the ``nodes`` that links connect with a lesser one, the ``root``."""
    members = nodes.select("node", F.posexplode("bands").alias("band", "hash")).select("node", F.xxhash64("band", "hash").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("least"), F.count("*").alias("size")).filter("size > 1")
    # A document in many large buckets is near the middle of its group, and links most as a centre.
    stars = settled(members.join(buckets, "bucket").groupBy("node", "least").agg(F.sum(F.log2("size")).alias("central")))
    regions = components(stars.select(F.col("node").alias("a"), F.col("least").alias("b"))).withColumnRenamed("root", "region")
    central = stars.groupBy("node").agg(F.sum("central").alias("central"))
    found = nodes.select("node", "n", "text_md5").join(central, "node").join(regions, "node", "left")
    found = settled(found.withColumn("region", F.coalesce("region", "node")))
    parts = F.ceil(F.sum("n") / PART_HASHES)
    large = settled(found.groupBy("region").agg(parts.alias("parts")).filter("parts > 1"))
    centres = found.join(large, "region", "left_semi").groupBy("region", F.pmod(F.hash("node"), F.lit(CENTRES)).alias("slot")).agg(
        F.max_by("node", F.struct("central", "node")).alias("node")
    ).select("node", F.lit(True).alias("centre"))
    dealt = found.join(large, "region", "left").join(centres, "node", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    places = F.when(F.col("centre"), _each("parts", lambda k: _place(k))).otherwise(F.array(_place(_part("parts"))))
    alone = dealt.select("text_md5", "node", F.col("node").alias("label"), F.lit(True).alias("apart"), places.alias("places"))
    links = _links(docs, settled(alone), percent, width)
    roots = components(links)
    if large.isEmpty():
        return roots

    rooted = found.join(large, "region").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = rooted.groupBy("region", "root").count().groupBy("region").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    rooted = settled(rooted.join(main, "region").withColumn("apart", F.col("root") != F.col("main")))
    stray = rooted.filter("apart").groupBy("region").agg(parts.alias("stray_parts"))
    everywhere = F.when(F.col("apart"), _each("parts", lambda k: _place(_part("stray_parts"), k))).otherwise(F.array().cast("array<long>"))
    places = F.array_union(_each("stray_parts", lambda k: _place(k, _part("parts"))), everywhere)
    dealt = settled(rooted.join(stray, "region").select("text_md5", "node", F.col("root").alias("label"), "apart", places.alias("places")))
    return roots if dealt.isEmpty() else components(links.unionByName(_links(docs, dealt, percent, width)))


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILAR_PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_shingles, component_id, kept, first``.

    Documents are linked if their sets of ``width``-word runs have at least ``percent`` of 100
    in common; ``component_id`` is the least doc_id that links reach, and ``kept`` says whether it
    is the row's own. ``first`` holds for one row of each group, also where ids are null or
    repeated. Texts without words, null ones among them, are linked with nothing.
    """
    rows = _signed(docs, width)
    nodes = settled(
        rows.filter("n_shingles > 0").groupBy("set_id").agg(
            F.min("row").alias("node"), F.min("doc_id").alias("least_id"), F.any_value("n_shingles").alias("n"),
            F.any_value("text_md5").alias("text_md5"), F.any_value("bands").alias("bands"),
        )
    )
    roots = _connected(docs, nodes, percent, width)
    grouped = nodes.select("set_id", "node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = grouped.join(least, "root").select("set_id", "root", "component_id")
    own = F.col("n_shingles") == 0
    result = rows.drop("bands").join(groups, "set_id", "left").withColumn(
        "component_id", F.when(own, F.col("doc_id")).otherwise(F.col("component_id"))
    )
    # The root is the least row of its group's sets, so it stands for the group.
    return result.select(
        "doc_id", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("doc_id").isNull() & F.col("component_id").isNull()).alias("kept"),
        (own | (F.col("row") == F.col("root"))).alias("first"), "text_md5",
    )


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT, width: int = 5) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, columns unchanged.

    Decisions are joined by id and text hash, so texts move once. Rows repeated whole under one
    id stay together, as they do in the input; exact deduplication removes them.
    """
    groups = near_duplicate_groups(docs, percent, width)
    kept = groups.filter("first").select(F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("text_md5").alias("_md5"))
    own = (F.coalesce(docs["doc_id"].cast("long"), F.lit(0)) == kept["_id"]) & (
        F.md5(F.coalesce(docs["text"], F.lit(""))) == kept["_md5"]
    )
    return docs.join(kept, own, "left_semi")
