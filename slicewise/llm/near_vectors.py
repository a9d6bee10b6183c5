"""Near-duplicate embeddings by randomly rotated binary codes.

Each vector is turned by a fixed random rotation and kept as the signs of its coordinates, with one
number for how well they stand for it (RaBitQ, Gao and Long, 2024). The code's product with another
whole vector, divided by that number, estimates their cosine without bias, and its error is
known in advance. Pairs whose estimate lies too far below the wanted cosine are done with; all
others are computed exactly, in double precision.

Vectors are compared in cells around pivots. Each is at home with its nearest pivot and visits, as
a code, the cells of the next ones; whole vectors follow only where an estimate asks for them.
Equal vectors are compared once. Large cells are cut into parts, and tasks pass on sums
and one link for each vector, so that a group of copies never makes all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.llm.common import BROADCAST_BYTES, settled
from slicewise.llm.components import components

SIMILAR = 0.95
#: Cells that a vector is compared in. Of pairs just above the wanted cosine nearly all meet in one of them.
PROBES = 8
#: Pivots come from a sample of this many vectors, with one for each CELL_ROWS of all vectors at most.
PIVOT_SAMPLE, CELL_ROWS = 4096, 256
#: No pivot is closer to another one, so that a group of near copies isn't spread over many cells.
PIVOT_COSINE = 0.6
#: Vectors at home in one part of a cell, about, and visitors that are compared with them at once.
PART_ROWS, VISITORS = 4096, 1024
#: How many standard errors an estimate may be off.
ERRORS = 4.0


@lru_cache
def rotation(width: int) -> np.ndarray:
    """A random rotation into as many dimensions as codes have bits: 128 or more."""
    bits = max(128, -(-width // 64) * 64)
    return np.linalg.qr(np.random.default_rng(11).standard_normal((bits, bits)))[0][:width].astype(np.float32)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of unit vectors, a bit for each dimension, and their products with the vectors that they stand for."""
    turned = units.astype(np.float32) @ rotation(units.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimates(codes: np.ndarray, fits: np.ndarray, units: np.ndarray) -> np.ndarray:
    """The cosine of each coded vector (row) with each of ``units`` (column), without bias."""
    turned = units.astype(np.float32) @ rotation(units.shape[1])
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    return signs @ turned.T / (fits * np.sqrt(turned.shape[1], dtype=np.float32))[:, None].astype(np.float32)


def error(fits: np.ndarray, bits: int, cosine: float) -> np.ndarray:
    """The standard error of the estimates for pairs of this ``cosine``, or a greater one."""
    return np.sqrt((1 - cosine**2) * np.maximum(0, 1 - fits**2) / (bits - 1)) / fits


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of 64-bit floats as unit vectors; shorter ones end in zeros."""
    found = np.zeros((len(vectors), width))
    for row, value in zip(found, vectors.to_pylist()):
        own = np.frombuffer(value)
        row[: len(own)] = own
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _keyed(vectors: DataFrame) -> DataFrame:
    """``vec_id, key, vector``: the vector's bytes and their hash, null for those that can't be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for row in batch.column(1):
                own = row.values.to_numpy(zero_copy_only=False).astype(float) if row.is_valid else np.zeros(0)
                # Adding zero makes -0.0 and 0.0 the same bytes.
                values.append((np.trim_zeros(own, "b") + 0.0).tobytes() if own.any() and np.isfinite(own).all() else None)
            keys = [v and hashlib.blake2b(v, digest_size=16).digest() for v in values]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(values, pa.binary())], ["vec_id", "key", "vector"]
            )

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(run, "vec_id long, key binary, vector binary")


def _pivots(nodes: DataFrame, width: int, rows: int) -> np.ndarray:
    """Unit vectors that are apart from one another, out of those with the least hashes."""
    sample = nodes.orderBy("key").limit(PIVOT_SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    units, found = _matrix(sample, width), []
    near = np.full(len(units), -1.0)
    for k, unit in enumerate(units):
        if near[k] < PIVOT_COSINE and len(found) * CELL_ROWS <= rows:
            found.append(unit)
            near = np.maximum(near, units @ unit)
    return np.array(found)


def _placed(nodes: DataFrame, pivots: np.ndarray, probes: int) -> DataFrame:
    """``nodes`` with ``cells``, those of the nearest pivots, the nearest first, and their ``code`` and ``fit``."""
    width, shared = pivots.shape[1], nodes.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, VISITORS) for at in range(0, batch.num_rows, VISITORS)):
                units = _matrix(part.column("vector"), width)
                cells = np.argsort(-(units @ shared.value.T), axis=1, kind="stable")[:, :probes].astype(np.int32)
                codes, fits = encode(units)
                ends = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(cells.ravel())),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(fits.astype(float))],
                    [*part.schema.names, "cells", "code", "fit"],
                )

    fields = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    return nodes.mapInArrow(run, f"{fields}, cells array<int>, code binary, fit double")


def _in_cells(rows: DataFrame, compare: Callable[[pa.RecordBatch], object], schema: str) -> DataFrame:
    """Runs ``compare`` over each part of a cell.

    It is called with all rows that are at home there and gives an object that is called with some
    visitors at a time, and at the end without any; both calls return result columns.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, homes, compared = None, [], None
        for batch in batches:
            places = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "part", "visits")])
            starts = np.flatnonzero(np.diff(places, axis=1, prepend=-1).any(axis=0))
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                cell, part, visits = places[:, start]
                if (cell, part) != key:
                    if compared:
                        yield pa.RecordBatch.from_arrays(compared(None), names)
                    key, homes, compared = (cell, part), [], None
                if not visits:
                    homes.append(batch.slice(start, end - start))
                elif homes:
                    compared = compared or compare(pa.Table.from_batches(homes).combine_chunks().to_batches()[0])
                    for at in range(start, end, VISITORS):
                        yield pa.RecordBatch.from_arrays(compared(batch.slice(at, min(VISITORS, end - at))), names)
        if compared:
            yield pa.RecordBatch.from_arrays(compared(None), names)

    return rows.repartition("cell", "part").sortWithinPartitions("cell", "part", "visits").mapInArrow(run, schema)


class Estimated:
    """Which vectors of a cell may have a partner there: ``cell, part, visits, node``."""

    def __init__(self, homes: pa.RecordBatch, width: int, cosine: float) -> None:
        self.place = [homes.column(c)[0].as_py() for c in ("cell", "part")]
        self.nodes = homes.column("node").to_numpy()
        self.units, self.cosine = _matrix(homes.column("vector"), width), cosine
        self.wanted = np.zeros(len(self.nodes), bool)

    def __call__(self, visitors: pa.RecordBatch | None) -> list[pa.Array]:
        if visitors is None:
            return self._rows(self.nodes[self.wanted], 0)
        nodes, fits = visitors.column("node").to_numpy(), visitors.column("fit").to_numpy()
        codes = np.frombuffer(b"".join(visitors.column("code").to_pylist()), np.uint8).reshape(len(nodes), -1)
        least = self.cosine - ERRORS * error(fits, codes.shape[1] * 8, self.cosine)
        near = (estimates(codes, fits, self.units) >= least[:, None]) & (nodes[:, None] != self.nodes)
        self.wanted |= near.any(axis=0)
        return self._rows(nodes[near.any(axis=1)], 1)

    def _rows(self, nodes: np.ndarray, visits: int) -> list[pa.Array]:
        return [pa.array(np.full(len(nodes), v, np.int32)) for v in (*self.place, visits)] + [pa.array(nodes)]


class Linked:
    """Links of the vectors of a cell: ``node, other, links``, a row for each with one of its links and their number."""

    def __init__(self, homes: pa.RecordBatch, width: int, cosine: float) -> None:
        self.cell, self.cosine, self.width = homes.column("cell")[0].as_py(), cosine, width
        self.nodes, self.copies = homes.column("node").to_numpy(), homes.column("n").to_numpy()
        self.units, self.cells = _matrix(homes.column("vector"), width), np.array(homes.column("cells").to_pylist())
        self.links = np.zeros(len(self.nodes), np.int64)
        self.groups = np.arange(len(self.nodes))  # by the first member of each

    def __call__(self, visitors: pa.RecordBatch | None) -> list[pa.Array]:
        if visitors is None:
            return [pa.array(c) for c in (self.nodes, self.nodes[self.groups], self.links)]
        nodes, copies = visitors.column("node").to_numpy(), visitors.column("n").to_numpy()
        near = (_matrix(visitors.column("vector"), self.width) @ self.units.T >= self.cosine) & (nodes[:, None] != self.nodes)
        home = np.array([c[0] for c in visitors.column("cells").to_pylist()])
        # Those that visit each other's cells meet twice, and count in the first of the two.
        twice = (self.cells[None] == home[:, None, None]).any(axis=2) & (home < self.cell)[:, None]
        near &= ~twice
        guests = near & (home != self.cell)[:, None]  # all others are at home here too, where they get their own row
        self.links += copies @ guests
        linked = near.any(axis=1)
        near, nodes = near[linked], nodes[linked]
        first = self._join(near) if len(near) else np.zeros(0, np.int64)
        return [pa.array(c) for c in (nodes, self.nodes[first], near @ self.copies)]

    def _join(self, near: np.ndarray) -> np.ndarray:
        """Puts the partners of each row into one group, and returns its first member."""
        while True:
            first = np.where(near, self.groups, len(self.groups)).min(axis=1)
            joined = np.minimum(np.where(near, first[:, None], len(self.groups)).min(axis=0), self.groups)
            least = self.groups.copy()
            np.minimum.at(least, self.groups, joined)
            joined = least[self.groups]
            if (joined == self.groups).all():
                return first
            self.groups = joined


def near_vector_groups(vectors: DataFrame, cosine: float = SIMILAR, probes: int = PROBES) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding``).

    Vectors are linked if their cosine is ``cosine`` or more. ``n_links`` counts the other rows that a row
    is linked with, ``component_id`` is the least vec_id that links reach, and ``kept`` says whether it is
    the row's own. Null, empty and zero vectors, and those with a null, infinite or undefined
    component, have no links. Shorter vectors count as ending in zeros. Rows that share a vec_id, or
    have none, stay rows of their own.
    """
    keyed = _keyed(vectors)
    equal = keyed.filter("key is not null").groupBy("key").agg(
        F.count("*").alias("n"), F.min("vec_id").alias("least_id"), F.any_value("vector").alias("vector")
    )
    nodes = settled(equal.withColumn("node", F.monotonically_increasing_id()))
    rows, longest = nodes.agg(F.count("*"), F.max(F.length("vector"))).first()
    plain = F.col("vec_id").alias("component_id")
    if not rows:
        return keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), plain, F.lit(True).alias("kept"))
    width = longest // 8
    placed = settled(_placed(nodes.drop("least_id"), _pivots(nodes, width, rows), probes))

    home = F.element_at("cells", 1).alias("cell")
    # No more rows than there are pivots.
    parts = F.broadcast(placed.groupBy(home).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")))
    at_home = placed.select(home, "node", "vector").join(parts, "cell").select(
        "cell", F.pmod(F.hash("node"), "parts").alias("part"), F.lit(0).alias("visits"), "node", "vector"
    )
    visiting = placed.select(F.explode("cells").alias("cell"), "node", "code", "fit").join(parts, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("visits"), "node", "code", "fit"
    )
    wanted = settled(_in_cells(
        at_home.unionByName(visiting, allowMissingColumns=True), lambda homes: Estimated(homes, width, cosine),
        "cell int, part int, visits int, node long",
    ))
    if wanted.count() * 64 <= BROADCAST_BYTES:
        wanted = F.broadcast(wanted)
    links = settled(_in_cells(
        placed.select("node", "n", "vector", "cells").join(wanted, "node"), lambda homes: Linked(homes, width, cosine),
        "node long, other long, links long",
    ))

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = nodes.select("key", "node", "n", "least_id").join(counts, "node", "left").join(roots, "node", "left")
    known = settled(known.withColumn("root", F.coalesce("root", "node")))
    least = known.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = known.join(least, "root").select("key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    alone = F.col("key").isNull()
    return keyed.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
