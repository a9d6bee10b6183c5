"""Scoring texts with a log-bilinear language model that is trained on the corpus.

The model predicts a word from the two before it: the sum of their context vectors, times the
word's own vector, plus a bias. It knows the most frequent words one by one and the others by
their last two bytes; within such a class, words share the class's probability by their
counts. So every word of the corpus, and one unknown word for each class, has a probability,
and they add up to 1.

Training is noise-contrastive: the model learns to tell the words of the texts from words drawn
by frequency, which needs no sum over the vocabulary. Each task trains on its own texts from
common parameters; these are averaged after each round, and each text serves in one round.
For scoring, products of the parameter matrices give each pair of context words its exact
normaliser.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.llm.common import map_rows, settled, text_bytes
from slicewise.llm.words import hashed_words

WORDS, ENDINGS, DIMENSIONS = 1280, 256, 24
#: Most frequent words whose counts every task has at hand, at most; counts of others are joined.
COUNTED_WORDS = 1 << 17
BANDS_PER_DOUBLING = 64
ROUNDS, BATCH, NOISE, RATE = 2, 4096, 48, 0.1
#: Parameter sets that are added up in one place.
FAN_IN = 16
#: The hash of the end of a text, which is a word like others.
END = np.uint64(0x5851F42D4C957F2D)


def _tokens(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    hashes, endings = hashed_words(text.lower())
    return np.append(hashes, END), np.append(endings, 0)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` over all texts; tasks add up before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_tokens(t.as_py()) for t in batch.column(0)]
            words, first, n = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(np.concatenate([f[1] for f in found])[first]), pa.array(n)],
                ["word", "ending", "n"],
            )

    found = docs.select(text_bytes()).mapInArrow(run, "word long, ending long, n long")
    return found.groupBy("word", "ending").agg(F.sum("n").alias("n"))


class Lookup:
    """Positions of known 64-bit keys, for whole arrays at once; -1 for others.

    Keys whose low bits another key has already are left out: ``kept`` has those that are in.
    """

    def __init__(self, keys: np.ndarray):
        self.mask = np.uint64((1 << max(4, int(len(keys)).bit_length() + 3)) - 1)
        self.keys = keys
        self.slots = np.full(int(self.mask) + 1, -1, np.int32)
        self.slots[(keys & self.mask)[::-1]] = np.arange(len(keys), dtype=np.int32)[::-1]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = self.slots[keys & self.mask]
        return np.where(self.keys[at] == keys, at, -1)


@dataclass
class Vocabulary:
    """What the model knows of the corpus; its size doesn't depend on the corpus."""

    lookup: Lookup
    counts: np.ndarray
    symbols: np.ndarray  # of each counted word
    of_ending: np.ndarray  # symbol of words that are not known one by one, by ending
    frequency: np.ndarray  # of each symbol
    members: np.ndarray  # log10 of what words of each symbol share: their counts, plus 1 for each and the unknown
    tokens: int
    distinct: int

    def symbolise(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text's words as hashes, as positions among counted words and as symbols."""
        hashes, endings = _tokens(text)
        at = self.lookup(hashes)
        return hashes, at, np.where(at >= 0, self.symbols[at], self.of_ending[endings])


def vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words are chosen by bands of their counts, so that the driver gets no others.
    band = F.floor(F.log2("n") * BANDS_PER_DOUBLING)
    bands = counts.groupBy(band.alias("band")).agg(F.count("*").alias("words")).toPandas().sort_values("band", ascending=False)
    fit = bands.band[bands.words.cumsum() <= COUNTED_WORDS]
    top = counts.filter(band >= int(fit.min())).toPandas() if len(fit) else counts.limit(0).toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True])
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    words = np.append(END, top.word.to_numpy(np.int64).view(np.uint64))
    n, endings = np.append(0, top.n.to_numpy(np.int64)), np.append(0, top.ending.to_numpy(np.int64))
    twin = np.flatnonzero(words[1:] == END) + 1  # the end comes first, wherever its count has put it
    n[0] = n[twin].sum()
    words, n, endings = (np.delete(x, twin) for x in (words, n, endings))
    lookup = Lookup(words)
    known = np.flatnonzero(lookup(words) >= 0)[:WORDS]

    mass, kinds = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
    mass[by_ending.ending], kinds[by_ending.ending] = by_ending.n, by_ending.words
    np.subtract.at(mass, endings[known], n[known])
    np.subtract.at(kinds, endings[known], 1)
    of_ending = np.full(1 << 16, WORDS + ENDINGS - 1)
    of_ending[np.argsort(-mass, kind="stable")[: ENDINGS - 1]] = WORDS + np.arange(ENDINGS - 1)
    symbols = of_ending[endings]
    symbols[known] = np.arange(len(known))
    frequency, members = np.zeros(WORDS + ENDINGS), np.ones(WORDS + ENDINGS)
    np.add.at(frequency, of_ending, mass)
    np.add.at(members, of_ending, mass + kinds)
    frequency[: len(known)] = n[known]
    return Vocabulary(lookup, n, symbols, of_ending, frequency, np.log10(np.maximum(members, 1)), tokens, distinct)


class LogBilinear:
    """The parameters, one array: context vectors for either place, word vectors and biases."""

    def __init__(self, frequency: np.ndarray, parameters: np.ndarray | None = None):
        n = len(frequency)
        share = (frequency + 0.5) / (frequency + 0.5).sum()
        if parameters is None:
            start = np.random.default_rng(1).normal(0, 0.1, (n, 3 * DIMENSIONS + 1))
            start[:, -1] = np.log(share)
            parameters = start.astype(np.float32)
        self.share, self.parameters = share.astype(np.float32), parameters
        self.squares = np.full_like(parameters, 1e-2)

    def parts(self, of: np.ndarray) -> tuple[np.ndarray, ...]:
        d = DIMENSIONS
        return of[:, :d], of[:, d : 2 * d], of[:, 2 * d : 3 * d], of[:, -1]

    def train(self, one: np.ndarray, two: np.ndarray, word: np.ndarray, random: np.random.Generator) -> None:
        """One step on words and the ones before them: true words against NOISE words that the batch shares."""
        near, far, out, bias = self.parts(self.parameters)
        noise = random.choice(len(self.share), NOISE, p=self.share / self.share.sum(dtype=np.float64))
        expected = np.log(NOISE * self.share)
        context = near[one] + far[two]
        true = np.einsum("ij,ij->i", context, out[word]) + bias[word] - expected[word]
        false = context @ out[noise].T + bias[noise] - expected[noise]
        up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
        down = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
        back = up[:, None] * out[word] + down @ out[noise]

        slope = np.zeros_like(self.parameters)
        d_near, d_far, d_out, d_bias = self.parts(slope)
        d_near += _gathered(one, back, len(slope))
        d_far += _gathered(two, back, len(slope))
        d_out += _gathered(word, up[:, None] * context, len(slope))
        np.add.at(d_out, noise, down.T @ context)
        d_bias += np.bincount(word, up, len(slope))
        np.add.at(d_bias, noise, down.sum(axis=0))
        slope /= len(word) ** 0.5
        self.squares += slope * slope
        self.parameters += RATE * slope / np.sqrt(self.squares)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities apart from the context, for either place, and each pair of context words' normaliser."""
        near, far, out, bias = self.parts(self.parameters)
        near, far = near @ out.T, far @ out.T + bias
        high = near.max(axis=1), far.max(axis=1)
        total = np.exp(near - high[0][:, None]) @ np.exp(far - high[1][:, None]).T
        return np.stack([near, far]), np.log(total) + high[0][:, None] + high[1]


def _gathered(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows that go to the same place."""
    width = rows.shape[1]
    flat = (at[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat, rows.ravel(), n * width).reshape(n, width)


def _context(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol before each one and the one before that; texts start after an end, symbol 0."""
    before = np.concatenate([[0, 0], symbols[:-1]])
    return before[1:], before[:-1]


def train(docs: DataFrame, words: Vocabulary) -> LogBilinear:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(words)
    turn = F.pmod(F.xxhash64("text"), F.lit(ROUNDS))
    model = LogBilinear(words.frequency)
    for part in range(ROUNDS):
        start = spark.sparkContext.broadcast(model.parameters)

        def rows(batches: Iterator[dict], start=start) -> Iterator[tuple]:
            words = shared.value
            own = LogBilinear(words.frequency, start.value.copy())
            random, held, size, seen = np.random.default_rng(2), [], 0, 0
            for batch in batches:
                for k, text in enumerate(batch["text"]):
                    symbols = words.symbolise(text)[2]
                    held.append((*_context(symbols), symbols))
                    size += len(symbols)
                    if size >= 64 * BATCH or k == len(batch["text"]) - 1:
                        columns = [np.concatenate(c) for c in zip(*held)]
                        for at in range(0, size, BATCH):
                            own.train(*(c[at : at + BATCH] for c in columns), random)
                        held, size, seen = [], 0, seen + size
            if seen:
                yield TaskContext.get().partitionId(), float(seen), (own.parameters * np.float32(seen)).tobytes()

        found = settled(map_rows(docs.filter(turn == part).select(text_bytes().alias("text")), rows,
                                 "task long, seen double, parameters binary"))
        tasks = found.count()
        while tasks > FAN_IN:
            found = found.groupBy(F.expr(f"task div {FAN_IN}").alias("task")).applyInPandas(_add, found.schema)
            tasks = -(-tasks // FAN_IN) if (found := settled(found)).count() else 0
        if tasks:
            sums = found.toPandas()
            total = sum(np.frombuffer(p, np.float32).astype(np.float64) for p in sums.parameters) / sums.seen.sum()
            model = LogBilinear(words.frequency, total.astype(np.float32).reshape(model.parameters.shape))
    return model


def _add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(p, np.float32) for p in rows.parameters)
    return pd.DataFrame({"task": [key[0]], "seen": [rows.seen.sum()], "parameters": [total.tobytes()]})


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in seven, by its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 7 == 2


def scored(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``, after training on those that are not held out.

    ``doc_id, held_out, n_tokens`` (words and the end), ``n_known`` (those in training texts),
    ``train_tokens, base_score`` and ``score``: the text's log10 probability by word frequency
    alone, with 1 added to each count, and by the model. Upper-case A to Z count as lower-case.
    A null text is an end alone.
    """
    learning = docs.filter(~held_out())
    counts = settled(word_counts(learning))
    words = vocabulary(counts)
    log_words, log_pairs = train(learning, words).tables()
    share = docs.sparkSession.sparkContext.broadcast
    shared = share(words), share(log_words), share(log_pairs)

    def rows(batches: Iterator[dict]) -> Iterator[tuple]:
        words, (near, far), normal = (x.value for x in shared)
        log_counts = np.log10(words.counts + 1.0)
        base = np.log10(words.tokens + words.distinct + 1.0)
        for batch in batches:
            for doc_id, held, text in zip(batch["doc_id"], batch["held_out"], batch["text"], strict=True):
                hashes, at, symbols = words.symbolise(text)
                one, two = _context(symbols)
                model = (near[one, symbols] + far[two, symbols] - normal[one, two]).sum(dtype=np.float64) / np.log(10)
                counted = at >= 0
                shares = symbols >= WORDS
                yield (
                    doc_id, held, len(hashes), int((words.counts[at[counted]] > 0).sum()), words.tokens,
                    float(log_counts[at[counted]].sum() - len(hashes) * base),
                    float(model + log_counts[at[counted & shares]].sum() - words.members[symbols[shares]].sum()),
                    hashes[~counted].view(np.int64).tolist(),
                )

    found = settled(map_rows(
        docs.select("doc_id", held_out().alias("held_out"), text_bytes().alias("text")), rows,
        f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()))
    # Words that are not in any training text add nothing here, the logarithm of 0 + 1.
    rare = found.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log_counts")
    )
    more = F.coalesce("log_counts", F.lit(0.0))
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        "train_tokens", (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )
