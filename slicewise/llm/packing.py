"""Packing tokenised documents into training sequences of several lengths.

Sequences come in tiers of 2048, 1024, 512 and 256 tokens. A document longer than the top
tier fills whole sequences first; its rest, like any shorter document, opens a sequence of the
shortest tier that holds it. What is then free is filled from the shorter tiers: the longest
pieces that fit go in whole, and the last one is cut to measure. So sequences are exactly
full, but for the last one of each task, and short documents can train with short windows.

Sequences of one tier are numbered into steps of equal numbers of tokens.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.llm.common import map_rows, text_bytes
from slicewise.llm.tokens import encoded, encoder

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 32768
END = 1
#: Tokens that a task gathers before it packs them; more gives more choice and takes 4 bytes each.
POOL_TOKENS = 4 << 20


class Packer:
    """Packs (key, start, ids) pieces; ``pack`` yields sequences as lists of such pieces."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.pools: dict[int, deque] = {t: deque() for t in tiers}
        self.tokens = 0

    def add(self, key: int, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Takes a document; yields the sequences that it fills alone."""
        top, whole = self.tiers[0], len(ids) // self.tiers[0] * self.tiers[0]
        for at in range(0, whole, top):
            yield [(key, at, ids[at : at + top])]
        if whole < len(ids):
            self._put((key, whole, ids[whole:]))

    def _put(self, piece: tuple) -> None:
        self.pools[min(t for t in self.tiers if t >= len(piece[2]))].append(piece)
        self.tokens += len(piece[2])

    def _take(self, space: int) -> tuple | None:
        """A piece of at most ``space`` tokens: from the longest tier that surely fits, or one cut to measure."""
        for tier in self.tiers:
            if self.pools[tier] and (tier <= space or len(self.pools[tier][0][2]) <= space):
                piece = self.pools[tier].popleft()
                self.tokens -= len(piece[2])
                return piece
        for tier in reversed(self.tiers):
            if self.pools[tier]:
                key, start, ids = self.pools[tier].popleft()
                self.tokens -= len(ids)
                self._put((key, start + space, ids[space:]))
                return key, start, ids[:space]
        return None

    def pack(self, last: bool) -> Iterator[list[tuple]]:
        """Full sequences from the longest tier down; what can't fill one waits unless this is the ``last`` call."""
        for tier in self.tiers:
            while self.pools[tier] and (last or self.tokens >= tier):
                first = self.pools[tier].popleft()
                self.tokens -= len(first[2])
                sequence, space = [first], tier - len(first[2])
                while space and (piece := self._take(space)):
                    sequence.append(piece)
                    space -= len(piece[2])
                yield sequence


def packed_pieces(docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS,
                  step_tokens: int = STEP_TOKENS, with_ids: bool = True) -> DataFrame:
    """A row for each piece of a document in a sequence.

    ``doc_id, start`` (the document's tokens before the piece), ``length, ids_crc32`` (of the ids
    as little-endian 32-bit numbers), ``doc_tokens, sequence_id, offset`` (in the sequence),
    ``tier`` (the sequence's window), ``step`` (a group of sequences of one tier with
    ``step_tokens`` tokens) and ``ids`` (unless ``with_ids`` is false). A document is its text's ids by the ``tokenizer``, a
    file of byte-level BPE ranks, and an end token; a null text has the end token alone. Each token is in one piece. Rows that
    share a doc_id, or have none, are packed each for itself.
    """

    def rows(batches: Iterable[dict]) -> Iterator[tuple]:
        encoding, packer = encoder(tokenizer), Packer(tiers)
        base = TaskContext.get().partitionId() << 36
        docs: dict[int, list] = {}  # by number: id, tokens, tokens not yet packed
        made = dict.fromkeys(tiers, 0)
        sequences = number = 0

        def emit(found: Iterator[list[tuple]]) -> Iterator[tuple]:
            nonlocal sequences
            for sequence in found:
                length = sum(len(ids) for _, _, ids in sequence)
                tier = min(t for t in tiers if t >= length)
                step = base + (made[tier] * tier // step_tokens) * len(tiers) + tiers.index(tier)
                made[tier] += 1
                offset = 0
                for key, start, ids in sequence:
                    doc = docs[key]
                    yield (doc[0], start, len(ids), zlib.crc32(ids.tobytes()), doc[1], base + sequences, offset,
                           tier, step, *([ids.view("<i4")] if with_ids else []))
                    offset += len(ids)
                    doc[2] -= len(ids)
                    if not doc[2]:
                        del docs[key]
                sequences += 1

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encoded(encoding, text.decode()), np.uint32(END)).astype("<u4")
                docs[number] = [doc_id, len(ids), len(ids)]
                yield from emit(packer.add(number, ids))
                number += 1
                if packer.tokens > POOL_TOKENS:
                    yield from emit(packer.pack(last=False))
        yield from emit(packer.pack(last=True))

    return map_rows(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), rows,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
        " tier int, step long" + ", ids array<int>" * with_ids, 512,
    )


def packed_sequences(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """The sequences themselves: ``sequence_id, tier, step, input_ids, doc_ids, lengths``."""
    pieces = packed_pieces(docs, tokenizer, **options)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return pieces.groupBy("sequence_id", "tier", "step").agg(parts.alias("parts")).select(
        "sequence_id", "tier", "step",
        F.flatten("parts.ids").alias("input_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
