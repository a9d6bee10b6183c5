"""Aligned tokens against a byte by byte comparison of both tokenizers' own libraries."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from slicewise.llm import packing, token_alignment, tokens

FOLDER = os.environ["TOKENIZER_DIR"]
PAIRS, PIECES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [
    "Unbelievable antidisestablishmentarianism, naïve café — 東京 😀!", "the cat sat on the mat", "the cat sat on the mat",
    None, "", " ", "  leading and trailing  ", "tabs\tand\nlines\r\n", "▁ is a mark of pieces", "<|endoftext|> <s> </s> <0x41>",
    "\x00 zero", "a" * 3000, "1234567890 " * 50, "Ünïcödé ßtraße " * 40,
]


def plain_alignment(texts):
    """For each text the groups of ids whose bytes end together."""
    first, second = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    found = []
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        groups, ids, ends = [], ([], []), [0, 0]
        whole = b" " + (text or "").encode()
        if text and b"".join(t for _, t in a) == whole == b"".join(t for _, t in b):
            sides = [iter(a), iter(b)]
            while ends != [len(whole)] * 2 or ids[0]:
                if ids[0] and ids[1] and ends[0] == ends[1]:
                    groups.append(ids)
                    ids = ([], [])
                    continue
                side = 0 if not ids[0] or (ids[1] and ends[0] < ends[1]) else 1
                token, value = next(sides[side])
                ids[side].append(token)
                ends[side] += len(value)
        found.append(groups)
    return found


def test_alignment_matches_a_walk_over_the_bytes(spark):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)] + [(1, TEXTS[1], "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    groups = plain_alignment([r[1] for r in rows])
    links = Counter((a[-1], b[-1]) for text in groups for a, b in text)
    highest = {}
    for (_, b), n in links.items():
        highest[b] = max(n, highest.get(b, 0))
    want = Counter()
    for (doc_id, *_), text in zip(rows, groups):
        own = [(links[a[-1], b[-1]], highest[b[-1]]) for a, b in text]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in text)
        want[(doc_id, sum(len(a) for a, _ in text), sum(len(b) for _, b in text), len(text), len(text), sum(n == m for n, m in own),
              sum(n for n, _ in own), hashlib.sha256(written.encode()).hexdigest() if text else "")] += 1
    found = token_alignment.alignment_report(spark, docs, PAIRS, PIECES)
    assert Counter(map(tuple, found.collect())) == want
    assert token_alignment.alignment_report(spark, docs.limit(0), PAIRS, PIECES).count() == 0


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_pieces_of_a_merge_have_equal_work_and_keep_common_ends(work):
    random = np.random.default_rng(work)
    for sizes in ((0, 0), (0, 5), (400, 3), (300, 300)):
        a, b = (np.unique(random.integers(0, 900, n)) for n in sizes)
        cuts = token_alignment.merge_cuts(a, b, work)
        assert (np.diff(cuts.sum(axis=1)) <= work + 1).all() and (np.diff(cuts, axis=0) >= 0).all()
        places = token_alignment.common_ends(a, b, work)
        assert a[places[0]].tolist() == b[places[1]].tolist() == np.intersect1d(a, b).tolist()


def test_long_runs_of_blanks_are_encoded_like_any_text():
    plain = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    text = "a" + " " * 2_000_000 + "b \n" + "\n" * 70_000 + "c" + "\t" * 70_000
    assert tokens.encoded(tokens.encoder(PAIRS), text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_texts_with_long_runs_of_blanks_are_packed(spark):
    docs = spark.createDataFrame([(1, "x" + " " * 2_000_000 + "y"), (2, "\n" * 1_000_000)], "doc_id long, text string")
    lengths = {r.doc_id: r.n for r in packing.packed_pieces(docs, PAIRS, with_ids=False).groupBy("doc_id").agg({"length": "sum"}).toDF("doc_id", "n").collect()}
    plain = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    assert lengths == {r.doc_id: len(plain.encode(r.text, add_special_tokens=False).ids) + 1 for r in docs.collect()}
