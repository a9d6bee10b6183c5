"""Collocations against a count of every phrase."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from slicewise.llm import phrases

SUPPORT, TOP = 6, 40


def made_up_rows():
    """Sentences with set phrases in them, made up for the test; odd texts, nulls and repeated rows."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(12)] + ["Été", "I", "x\xa0y"]
    fixed = ["New York City", "as well as", "machine learning", "in the end of it"]
    rows = []
    for k in range(300):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randrange(1, 25))]
        rows.append((k, "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "!\x0b"]) for p in parts), draw.choice(["en", "en", "de", None])))
    return rows + rows[:20] + [(None, None, None), (7, "", ""), (8, " \t\n.", "fr"), (9, "go " * 400, "la")]


def all_collocations(rows, support, top):
    counts = defaultdict(Counter)
    totals = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        kept = []
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.mark.parametrize("options", [{}, {"shards": 1}, {"set_bits": 64}])
def test_collocations_match_a_count_of_all_phrases(spark, monkeypatch, options):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 500)
    monkeypatch.setattr(phrases, "SHARD_IDS", 16)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, lang string, phrase string, n int").repartition(5)
    found = phrases.collocations(docs, support=SUPPORT, top=TOP, **options).collect()
    assert sorted(map(tuple, found)) == sorted(all_collocations(rows, SUPPORT, TOP))
    assert len(found) > TOP


def test_no_documents_have_no_collocations(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert phrases.collocations(docs).count() == 0


def test_tasks_do_not_all_pass_on_the_same_phrases(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_IDS", 16)
    spelt, found = phrases._spelt, []
    monkeypatch.setattr(phrases, "_spelt", lambda *args: found.append(spelt(*args)) or found[0])
    # Made up for the test: each text has all phrases, and 12 tasks read 16 texts each.
    text = " ".join(f"w{k}" for k in range(50))
    docs = spark.range(0, 192, 1, 12).selectExpr("id as doc_id", f"'{text}' as text", "'en' as lang")
    frequent = phrases.frequent_phrases(docs)
    assert {r.f for r in frequent.collect()} == {192}
    assert frequent.count() == 50 + 49 + 48 + 47
    assert found[0].count() <= 2 * frequent.count()


def test_a_set_of_hashes_takes_the_driver_little_more_than_its_bits(spark):
    bits, words = 1 << 24, 1 << 17
    rows = spark.range(words).selectExpr("id * 64 + id % 64 AS hash")
    tracemalloc.start()
    try:
        members = phrases._hash_set(rows, bits)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert int(np.bitwise_count(members).sum()) == words
    assert most < 8 * bits // 8
