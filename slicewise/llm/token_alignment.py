"""Which tokens of two tokenizers stand for the same bytes.

Both tokenizers cut the same bytes of a text. Where tokens of both end at one byte, a group
ends: the least runs of tokens of either side that stand for the same bytes. The ends of both
sides are merged to find these places. Diagonal binary searches cut the merge into pieces of equal
work beforehand, however unevenly the ends lie; each piece finds its own common ends, and a
group that runs over the end of a piece is put together from the two counts beside it.

The last tokens of a group end together and are linked. How often the corpus links two ids
says which token of one vocabulary fits one of the other best. Of two linked tokens one is the
end of the other, so a vocabulary allows at most as many linked pairs of ids as its tokens have
bytes, whatever the size of the corpus: some hundred thousand, which every task can hold.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.common import text_bytes
from slicewise.llm.tokens import encoded, encoder, piece_bytes, piece_model
from slicewise.sources.storage import shared_dir

#: Ends that a piece of the merge takes.
PIECE_ENDS = 1 << 16
#: Bytes of text that are merged together, about; a longer text is merged alone.
HELD_BYTES = 4 << 20
#: Written rows whose links are looked up at once.
HELD_ROWS = 512
COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")


def merge_cuts(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> np.ndarray:
    """Rows ``i, j``: the merge of the rising ``a`` and ``b`` is cut after i and j of them, each ``work`` numbers.

    One binary search on each diagonal i + j finds its cut, all of them at once. Equal numbers stay in one piece.
    """
    diagonals = np.arange(0, len(a) + len(b), work)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)])
        low = np.where(first, middle + 1, low)
        high = np.where(open_ & ~first, middle, high)
    other = diagonals - low
    if len(a) and len(b):
        other += (low > 0) & (other < len(b)) & (a[low - 1] == b[np.minimum(other, len(b) - 1)])
    return np.append(np.stack([low, other], 1), [[len(a), len(b)]], axis=0)


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and ``b`` of the numbers that both hold, merged piece by piece."""
    cuts, found = merge_cuts(a, b, work), []
    for (i, j), (next_i, next_j) in zip(cuts, cuts[1:]):
        _, at_a, at_b = np.intersect1d(a[i:next_i], b[j:next_j], assume_unique=True, return_indices=True)
        found.append((at_a + i, at_b + j))
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else (a[:0], b[:0])


class Merged:
    """Texts encoded by both tokenizers, one after the other, and where their tokens end together."""

    def __init__(self, held: list[tuple], a_lengths: np.ndarray, b_lengths: np.ndarray) -> None:
        self.doc_ids = pa.array([d[0] for d in held], pa.int64())
        self.a, self.b = (np.concatenate([np.zeros(0, np.uint32), *(d[k] for d in held)]).astype(np.int64) for k in (1, 2))
        #: Where each text's tokens and groups begin.
        self.a_at, self.b_at = (np.cumsum([0, *(len(d[k]) for d in held)]) for k in (1, 2))
        # A text's end is common to both sides, so that no group runs over it.
        self.a_last, self.b_last = common_ends(np.cumsum(a_lengths[self.a]), np.cumsum(b_lengths[self.b]))
        self.at = np.searchsorted(self.a_last, self.a_at)

    def lists(self) -> list[pa.Array]:
        """Ids of both sides, and the tokens in each group, as a list for each text."""
        sizes = (np.diff(last, prepend=-1) for last in (self.a_last, self.b_last))
        columns = [(self.a_at, self.a), (self.b_at, self.b), *((self.at, n) for n in sizes)]
        return [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(v.astype(np.int32))) for at, v in columns]

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        tokens = np.empty(len(self.a) + len(self.b), object)
        # A token of A follows the tokens of B in earlier groups, one of B those of A up to its own group.
        groups = [np.searchsorted(last, np.arange(len(ids))) for last, ids in ((self.a_last, self.a), (self.b_last, self.b))]
        a_before, b_before = self.a_last + 1, np.append(0, self.b_last + 1)
        tokens[np.arange(len(self.a)) + b_before[groups[0]]] = _written(self.a, self.a_last, b"|")
        tokens[np.arange(len(self.b)) + a_before[groups[1]]] = _written(self.b, self.b_last, b";")
        at = self.a_at + self.b_at
        return [hashlib.sha256(b"".join(tokens[i:j].tolist())[:-1]).hexdigest() if j > i else "" for i, j in zip(at, at[1:])]

    def links(self) -> np.ndarray:
        """For each group the ids of its last tokens, as one number."""
        return self.a[self.a_last] << 32 | self.b[self.b_last]


_numbers: dict[bytes, np.ndarray] = {}


def _written(ids: np.ndarray, last: np.ndarray, end: bytes) -> np.ndarray:
    """The ids as text, each with a comma, or with ``end`` at the places ``last``."""
    largest = int(ids.max(initial=0))
    for mark in (b",", end):
        if len(_numbers.get(mark, ())) <= largest:
            _numbers[mark] = np.array([b"%d%b" % (i, mark) for i in range(largest + 1)], object)
    found = _numbers[b","][ids]
    found[last] = _numbers[end][ids[last]]
    return found


def _merged(batches: Iterator[pa.RecordBatch], byte_pairs: str, pieces: str) -> Iterator[Merged]:
    """The texts of ``batches`` (``doc_id, text``), about HELD_BYTES at a time."""
    first, second = encoder(byte_pairs), piece_model(pieces)
    b_bytes = piece_bytes(second)
    lengths = np.array([len(first.decode_single_token_bytes(i)) for i in range(first.n_vocab)]), np.array(list(map(len, b_bytes)))
    none = np.zeros(0, np.uint32)
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            own = text.as_py()
            plain = own.decode(errors="replace")
            b = second.encode(plain) if own else []
            same = b and b"".join([b_bytes[i] for i in b]) == b" " + own
            ids = (encoded(first, " " + plain, marks=False), np.array(b, np.uint32)) if same else (none, none)
            held.append((doc_id.as_py(), *ids))
            size += len(own)
            if size >= HELD_BYTES:
                yield Merged(held, *lengths)
                held, size = [], 0
    if held:
        yield Merged(held, *lengths)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))


def aligned(docs: DataFrame, byte_pairs: str, pieces: str) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_sizes, b_sizes``: each text's ids by both tokenizers, and the tokens of each group.

    ``byte_pairs`` is a rank file of byte-level BPE (A), ``pieces`` a sentencepiece model (B). As B
    puts a blank before the text, A gets one too. Marks such as ``<|endoftext|>`` are plain text.
    Null and empty texts, and those whose tokens don't give back their bytes, have empty
    lists. Rows that share a doc_id, or have none, stay rows of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _merged(batches, byte_pairs, pieces):
            yield pa.RecordBatch.from_arrays([texts.doc_ids, *texts.lists()], ["doc_id", *COLUMNS])

    return _texts(docs).mapInArrow(run, "doc_id long, " + ", ".join(f"{c} array<int>" for c in COLUMNS))


def alignment_report(spark: SparkSession, docs: DataFrame, byte_pairs: str, pieces: str) -> DataFrame:
    """A row for each row of ``docs``, with the size of its alignment and how usual its links are.

    ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best`` (links to the id of A that the corpus
    links most often with their id of B, ties included), ``count_sum`` (how often the corpus has the
    text's links, in sum) and ``groups_sha256`` of the groups, written ``a1,a2|b1;a3|b2,b3``; it is empty
    for texts without tokens, as they are in ``aligned``. Links are written to the shared folder
    first, so that texts are encoded once.
    """
    sizes = ["n_a", "n_b", "n_groups"]
    names = ["doc_id", *sizes, "groups_sha256", "links", "pairs", "times"]

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for texts in _merged(batches, byte_pairs, pieces):
            links = texts.links()
            found, more = np.unique(links, return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, more]), len(pairs)).astype(np.int64)
            own = [links[i:j].tobytes() for i, j in zip(texts.at, texts.at[1:])]
            numbers = [pa.array(np.diff(at)) for at in (texts.a_at, texts.b_at, texts.at)]
            none = pa.nulls(len(own), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [texts.doc_ids, *numbers, pa.array(texts.digests(), pa.string()), pa.array(own, pa.binary()), none, none], names
            )
        # The task's last row has the pairs that it linked, and how many times.
        none = [pa.nulls(1, t) for t in (*[pa.int64()] * 4, pa.string(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*none, *(pa.array([c], pa.list_(pa.int64())) for c in (pairs, times))], names)

    folder = f"{shared_dir(spark)}/alignment-{uuid.uuid4().hex}"
    _texts(docs).mapInArrow(
        sized, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, pairs array<long>, times array<long>"
    ).write.option("compression", "zstd").parquet(folder)
    written = spark.read.parquet(folder)
    linked = written.filter("pairs is not null").select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    # No more rows than the vocabularies have bytes, see above.
    counts = linked.groupBy("link.pairs").agg(F.sum("link.times").alias("times")).toPandas().sort_values("pairs").astype(np.int64)
    best = counts.groupby(counts["pairs"] & 0xFFFFFFFF)["times"].transform("max") == counts["times"]
    known = spark.sparkContext.broadcast((counts["pairs"].to_numpy(), best.to_numpy(np.int64), counts["times"].to_numpy()))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, *values = known.value
        for batch in (whole.slice(at, HELD_ROWS) for whole in batches for at in range(0, whole.num_rows, HELD_ROWS)):
            place = np.searchsorted(pairs, np.frombuffer(b"".join(batch.column("links").to_pylist()), np.int64))
            ends = np.append(0, np.cumsum(batch.column("n_groups").to_numpy()))
            sums = [pa.array(np.diff(np.append(0, np.cumsum(v[place]))[ends])) for v in values]
            kept = {name: batch.column(name) for name in ("doc_id", *sizes, "groups_sha256")}
            yield pa.RecordBatch.from_pydict(kept | {"n_links": kept["n_groups"], "n_best": sums[0], "count_sum": sums[1]}).select(result)

    result = ["doc_id", *sizes, "n_links", "n_best", "count_sum", "groups_sha256"]
    return written.filter("pairs is null").select("doc_id", *sizes, "groups_sha256", "links").mapInArrow(
        scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
