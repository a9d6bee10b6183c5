"""Collocations: phrases of a language whose words stand together far more often than apart.

Phrases are found as SON does it (Savasere, Omiecinski and Navathe, 1995). Documents are dealt out
over a few shards. A phrase that reaches the support in the whole corpus reaches a proportional part
of it in some shard, so each shard is mined completely at its part, and the union of what is
frequent in any shard holds every phrase wanted. Shards count phrases by 64-bit hashes, and the sum
over the shards is a phrase's count in all documents.

Its words are then read from one block of neighbouring ids that has it, which differs from phrase to
phrase. So each is passed on by the few tasks that hold this block, whatever the size of the corpus.

A shard is spread over many tasks like any Spark table. There are only a few, whatever the size
of the corpus, since a share of the support must stay well above one to leave anything out.
Tasks get sets of hashes as tables of bits of a fixed size. A full table lets more phrases
through, which fall below the support or have no count; it never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.llm.common import join_small, settled, text_bytes
from slicewise.llm.words import mix, run_hashes, word_hashes

SUPPORT = 30
LONGEST = 4
TOP = 2000
#: A phrase goes if a longer one has at least this share, in percent, of its occurrences.
COVERED_PERCENT = 80
SHARDS = 6
#: Neighbouring ids that make a block, which goes to one shard. They mostly lie in one task, which then counts a phrase once.
SHARD_IDS = 1 << 14
#: Bits of a set that tasks get, at most: 16 MB. Smaller sets take up to 64 bits for each member.
SET_BITS, FREE_BITS = 1 << 27, 64
#: Bytes of text whose words are held as arrays at once; texts without breaks may make it more.
BLOCK_BYTES = 2 << 20
#: Occurrences that a task counts before it passes them on, and hashes of phrases that it remembers to have spelt.
HELD_PHRASES = 1 << 22
#: Parts in which the phrases of a language are ranked before the best of each are ranked together.
RANK_PARTS = 64

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_BREAKS + b"\t", b"\n" * len(_BREAKS) + b" ")


class Block:
    """The words of some text: where they lie, their hashes, and in which piece between breaks each is."""

    def __init__(self, text: bytes) -> None:
        self.text = text
        data = np.frombuffer(text, np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = word_hashes(text)
        self.pieces = np.searchsorted(np.flatnonzero(data == 10), self.starts)

    def runs(self, lang: str, sets: list[np.ndarray], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each number of words up to ``length``: the first words of runs in one piece, and their hashes.

        Runs are those in the set of their number of words, if ``sets`` has one. A longer run needs both
        runs that are one word shorter.
        """
        shorter = None
        for n in range(1, length + 1):
            count = max(0, len(self.starts) - n + 1)
            if n == 1:
                at = np.arange(count)
            else:
                at = np.flatnonzero(shorter[:count] & shorter[1 : count + 1] & (self.pieces[:count] == self.pieces[n - 1 :]))
            hashes = _salted(run_hashes(self.hashes, n)[at], lang)
            if n <= len(sets):
                known = _in(sets[n - 1], hashes)
                at, hashes = at[known], hashes[known]
            shorter = np.zeros(count + 1, bool)
            shorter[at] = True
            yield at, hashes

    def phrase(self, at: int, n: int) -> str:
        return b" ".join(self.text[self.starts[at] : self.ends[at + n - 1]].split()).decode()


def _blocks(texts: list[bytes]) -> Iterator[Block]:
    """All texts, with a break between them, in blocks that end at breaks."""
    text = b"\n".join(texts).lower().translate(_PLAIN)
    at = 0
    while at < len(text):
        end = text.find(b"\n", at + BLOCK_BYTES) + 1 or len(text)
        yield Block(text[at:end])
        at = end


def _salted(hashes: np.ndarray, lang: str) -> np.ndarray:
    """Hashes of words or phrases that differ from language to language."""
    return mix(hashes ^ word_hashes(b"l" + lang.encode().hex().encode())[0])


def _in(members: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes % np.uint64(len(members) * 64)
    return (members[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1


def _hash_set(rows: DataFrame, bits: int) -> np.ndarray:
    """The column ``hash`` of ``rows`` as a table of ``bits`` bits; the driver gets no more than this."""
    place = F.col("hash").bitwiseAND(F.lit(bits - 1))
    words = rows.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
    # As Arrow columns: as rows, each word of bits would take the driver some hundred bytes.
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    members = np.zeros(bits // 64, np.uint64)
    members[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    held = int(np.bitwise_count(members).sum())
    while len(members) * 64 > max(64, held * FREE_BITS):  # few members need no large table
        members = members[: len(members) // 2] | members[len(members) // 2 :]
    return members


def _by_key(batch: pa.RecordBatch, *keys: str) -> Iterator[tuple[tuple, list[bytes]]]:
    """The texts of each key, a few MB at a time."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // (2 * BLOCK_BYTES)
    starts = np.flatnonzero(np.diff(sizes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        texts: dict[tuple, list[bytes]] = {}
        for *key, text in zip(*(batch.column(k).slice(start, end - start).to_pylist() for k in (*keys, "text"))):
            texts.setdefault(tuple(key), []).append(text)
        yield from texts.items()


def _mined(texts: DataFrame, sets: list[Broadcast], support: int, shards: int) -> DataFrame:
    """``hash, f, place``: runs of one word more than the last of ``sets`` holds that occur ``support`` times.

    ``f`` counts all occurrences; ``place`` is the least of hash ^ block for blocks that have the run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}
        size = 0

        def counts() -> Iterator[pa.RecordBatch]:
            for (_, need), found in held.items():
                blocks, hashes = zip(*found)
                keys, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
                block = np.array(blocks, np.int64)[np.searchsorted(np.cumsum([len(h) for h in hashes]), first, side="right")]
                columns = [block, keys.view(np.int64), np.full(len(keys), need, np.int64), n]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["block", "hash", "need", "n"])

        known = [s.value for s in sets]
        for batch in batches:
            for (number, need, lang), found in _by_key(batch, "block", "need", "lang"):
                for block in _blocks(found):
                    *_, (_, hashes) = block.runs(lang, known, len(known) + 1)
                    held.setdefault((number % shards, need), []).append((number, hashes))
                    size += len(hashes)
                    if size > HELD_PHRASES:
                        yield from counts()
                        held, size = {}, 0
        yield from counts()

    found = texts.mapInArrow(run, "block long, hash long, need long, n long")
    # Dealt out by hash alone, so that the shards' counts need no other shuffle to be added up.
    counts = found.repartition("hash").groupBy(F.pmod("block", F.lit(shards)).alias("shard"), "hash").agg(
        F.max("need").alias("need"), F.sum("n").alias("n"), F.min(F.col("hash").bitwiseXOR(F.col("block"))).alias("place")
    )
    return counts.groupBy("hash").agg(
        F.max(F.col("n") >= F.col("need")).alias("local"), F.sum("n").alias("f"), F.min("place").alias("place")
    ).filter(F.col("local") & (F.col("f") >= support)).drop("local")


def _sizes(texts: DataFrame) -> DataFrame:
    """``shard, lang, shard_words``: the words of each language in each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*key, sum(len(b.starts) for b in _blocks(found))) for key, found in _by_key(batch, "shard", "lang")]
            columns = zip(*rows) if rows else ((), (), ())
            types = pa.int32(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shard", "lang", "n"])

    return texts.mapInArrow(run, "shard int, lang string, n long").groupBy("shard", "lang").agg(F.sum("n").alias("shard_words"))


def _spelt(texts: DataFrame, sets: list[Broadcast], places: Broadcast) -> DataFrame:
    """``lang, phrase, hash``: the words of phrases in ``sets``, each from the block for which ``places`` has it.

    Tasks that share a block may repeat each other's phrases.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, spelt = [s.value for s in sets], np.zeros(0, np.uint64)
        for batch in batches:
            for (number, lang), found in _by_key(batch, "block", "lang"):
                for block in _blocks(found):
                    runs = list(block.runs(lang, known, len(known)))
                    lengths = np.repeat(np.arange(1, len(known) + 1), [len(at) for at, _ in runs])
                    at, hashes = (np.concatenate(side) for side in zip(*runs))
                    here = np.flatnonzero(_in(places.value, hashes ^ np.int64(number).view(np.uint64)))
                    new, first = np.unique(hashes[here], return_index=True)
                    unseen = ~np.isin(new, spelt, assume_unique=True)
                    new, first = new[unseen], here[first[unseen]]
                    phrases = [block.phrase(at[k], lengths[k]) for k in first]
                    columns = [pa.array([lang] * len(new), pa.string()), pa.array(phrases, pa.string()), pa.array(new.view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "hash"])
                    spelt = np.concatenate([spelt, new]) if len(spelt) < HELD_PHRASES else new

    return texts.mapInArrow(spell, "lang string, phrase string, hash long")


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, shards: int = SHARDS,
                     set_bits: int = SET_BITS) -> DataFrame:
    """``lang, phrase, words, f, n``: all phrases of 1 to ``longest`` words that occur ``support`` times or more.

    Words are lower-cased (A to Z) and parted by blanks and tabs; phrases don't run over
    punctuation or line ends. ``f`` counts all occurrences, ``n`` the words of the language. A null
    text is empty, a null language ``und``.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(
        F.coalesce(F.floor(F.col("doc_id").cast("long") / SHARD_IDS), F.lit(0)).cast("long").alias("block"),
        F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes().alias("text"),
    ).withColumn("shard", F.pmod("block", F.lit(shards)).cast("int"))
    sizes = settled(_sizes(texts))
    totals = settled(sizes.groupBy("lang").agg(F.sum("shard_words").alias("n")))
    # The shard's part of the support: what a phrase needs there at least, if it is to reach the whole.
    part = F.ceil(F.col("shard_words").cast("decimal(19,0)") * support / F.greatest("n", F.lit(1)))
    needs = settled(sizes.join(totals, "lang").select("shard", "lang", F.greatest(part, F.lit(1)).cast("long").alias("need")))
    shared = join_small(texts, needs, ["shard", "lang"])

    # Longer phrases are mined in turn, as they need both of their shorter parts.
    sets: list[Broadcast] = []
    mined: list[DataFrame] = []
    for _ in range(longest):
        mined.append(settled(_mined(shared, sets, support, shards)))
        sets.append(context.broadcast(_hash_set(mined[-1], set_bits)))
    counts = reduce(DataFrame.unionByName, mined)
    places = context.broadcast(_hash_set(counts.select(F.col("place").alias("hash")), set_bits))
    # Dealt out by hash alone, so that the join needs no other shuffle.
    frequent = _spelt(texts, sets, places).repartition("hash").distinct().join(counts.select("hash", "f"), "hash")
    frequent = frequent.withColumn("words", F.size(F.split("phrase", " ")))
    return join_small(frequent, totals, ["lang"]).select("lang", "phrase", "words", "f", "n")


def collocations(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, top: int = TOP,
                 covered_percent: int = COVERED_PERCENT, **options) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut in two where its score is least:
    a / (l + r) in two millionths, rounded down, for parts that occur ``l`` and ``r`` times. Phrases
    that a longer one covers to ``covered_percent`` are left out. Of equal scores the greater
    ``a`` comes first, then the lesser phrase in order of bytes; ``n`` counts the language's words.
    """
    frequent = settled(frequent_phrases(docs, support, longest, **options))
    phrases = frequent.filter("words > 1").withColumnRenamed("f", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumn(
        "first", F.expr("substring_index(phrase, ' ', k)")
    ).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    parts = frequent.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_phrase"), "f")
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts, (F.col("lang") == F.col("_lang")) & (F.col(part) == F.col("_phrase")))
        cuts = cuts.withColumnRenamed("f", count).drop("_lang", "_phrase")
    score = F.expr("cast(2000000 * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r) as bigint)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.filter("words > 2").select("lang", "a", "words", F.split("phrase", " ").alias("all"))
    inner = inner.withColumn("length", F.explode(F.expr("sequence(2, words - 1)"))).withColumn(
        "inner", F.explode(F.expr("transform(sequence(1, words - length + 1), i -> array_join(slice(all, i, length), ' '))"))
    )
    cover = inner.groupBy("lang", F.col("inner").alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * covered_percent
    kept = scored.join(cover, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.hash("phrase"), F.lit(RANK_PARTS))
    best = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
