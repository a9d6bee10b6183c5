"""Each corpus operator against a plain computation, on small rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest

from slicewise.llm import (
    exact_dedup, html_text, language_model, licenses, line_spread, mixing, near_dedup, packing, quality, token_files,
)
from slicewise.llm.components import components
from slicewise.llm.words import word_hashes

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, kept string"
WORDS = [a + b for a in "ba de fi go hu ja ke li mo nu".split() for b in "ra se ti vo".split()]


def sentence(k: int, n: int) -> str:
    return " ".join(WORDS[(k * 7 + i * i * (k % 5 + 1) + i) % len(WORDS)] for i in range(n))


def rows():
    """Copies, near copies, odd texts, nulls in each column, repeated rows; columns that operators use for their own."""
    long = sentence(3, 9000)
    texts = [sentence(k, 30 + k) for k in range(40)] + [None, "", " \n\t", "one", "One", "a b", None, long, long.upper()]
    texts += [sentence(50, 60), sentence(50, 58) + " other end", sentence(50, 60), "é ÉÀ a b", "x  y\n\n"]
    found = [(k, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, None, "a", "b", None) for k, t in enumerate(texts)]
    return [*found, found[4], (None, "no id here", None, None, 1, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def lowered(text) -> bytes:
    return (text or "").encode().lower()


def test_exact_duplicates_match_grouping_by_text(docs, no_docs):
    groups = defaultdict(list)
    for row in rows():
        groups[lowered(row[1])].append(row[0])
    want = Counter()
    for text, ids in groups.items():
        best = max((i for i in ids if i is not None), default=None)
        want.update((i, best, len(ids), hashlib.sha256(text).hexdigest()) for i in ids)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_shared_chunk_identifiers_are_made_longer(docs):
    """One byte can't tell all chunks apart; the result stays the same."""
    short, usual = (exact_dedup.exact_duplicates(docs, width).select("doc_id", "keep_id", "kept") for width in (1, 16))
    assert Counter(short.collect()) == Counter(usual.collect())


def test_chunks_are_cut_by_content():
    text = " ".join(random.Random(1).choices(WORDS, k=40000)).encode()
    assert b"".join(exact_dedup.chunks(text)) == text
    assert len(set(exact_dedup.chunks(text)) & set(exact_dedup.chunks(b"new start " + text))) > 3


def test_near_duplicates_match_all_pairs(docs, no_docs):
    sets = []
    for row in rows():
        words = lowered(row[1]).split()
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else set(words))
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    ids = [r[0] for r in rows()]
    least = {r: min((i for i, s in zip(ids, root) if s == r and i is not None), default=None) for r in set(root)}
    want = Counter((i, len(s), least[r]) for i, s, r in zip(ids, sets, root))
    found = near_dedup.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    assert sum(r["first"] for r in found) == len(set(root))
    assert near_dedup.near_duplicate_groups(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_quality_counts_match_plain_python(docs, no_docs):
    def count(text):
        words = text.split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split(b"\n") if line.strip()]
        return len(words), sum(len(w.decode()) for w in words), sum(text.count(bytes([c])) for c in b"#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)

    found = quality.quality_report(docs).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((r[0], *count((r[1] or "").encode())) for r in rows())
    assert not any(r.kept for r in found if r.base_failed or r.n_words < 10)
    assert quality.keep_good(docs).count() == sum(r.kept for r in found)
    assert quality.quality_report(no_docs).count() == 0
    assert count(b"a b c d e a b c d e")[4] == 10


def test_symbols_are_judged_by_source(spark):
    """A quarter of symbols is usual for tables and odd for prose."""
    table = " | ".join(sentence(1, 40).split())
    made = [(k, sentence(k, 40) if k % 2 else f"{table} {k}", "en", "prose" if k % 2 else "tables", 0) for k in range(60)]
    made.append((99, table, "en", "prose", 0))
    kept = quality.quality_report(spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long"))
    assert {r.doc_id for r in kept.filter("not kept and not base_failed").collect()} == {99}


def test_mix_meets_targets(spark, docs, no_docs):
    made = [(k, sentence(k, 20 + k % 50), f"s{k * k % 5}") for k in range(1500)]
    found = mixing.mix_report(spark.createDataFrame(made, "doc_id long, text string, source string")).toPandas()
    per_source = found.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert abs(per_source.target.sum() - found["size"].sum()) < 1e-3
    assert ((per_source.taken - per_source.target).abs() <= 100).all()
    assert (found.taken <= 3 * found["size"]).all()
    once, again = mixing.mix_report(docs).collect(), mixing.mix_report(docs.repartition(5)).collect()
    assert Counter(once) == Counter(again)
    assert mixing.mix(docs).count() == sum(r.copies for r in once)
    assert mixing.mix_report(no_docs).count() == 0


def test_packing_holds_each_token_once(docs, no_docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ids = packing.packed_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    unique = {r[0]: r[1] or "" for r in rows() if r[0] not in (None, 4)}
    for doc_id, text in unique.items():
        pieces = ids[ids.doc_id == doc_id].sort_values("start")
        assert [t for piece in pieces.ids for t in piece] == [*plain.encode(text, add_special_tokens=False).ids, 1]
        assert (pieces.doc_tokens == pieces.length.sum()).all()
    for _, own in ids.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= own.tier.iloc[0]
    assert all(zlib.crc32(b"".join(int(t).to_bytes(4, "little") for t in r.ids)) == r.ids_crc32 for r in ids.itertuples())
    assert packing.packed_pieces(no_docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, docs, no_docs):
    made = [(k, sentence(k % 90, 80)) for k in range(900)]
    found = language_model.scored(spark.createDataFrame(made, "doc_id long, text string")).toPandas()
    held = found[found.held_out]
    assert len(held) > 50 and held.score.sum() > 0.9 * held.base_score.sum()
    assert language_model.scored(docs).count() == len(rows())
    assert language_model.scored(no_docs).count() == 0


def test_main_text_leaves_out_frames_and_site_templates(spark):
    page = "<nav>menu</nav><div class=top>Site &amp; name</div><p>{}</p><p>more<div class='comments'>no</div><footer>f</footer>"
    made = [(k, f"http://h.example/{k}", page.format(sentence(k, 12))) for k in range(8)] + [(9, None, None), (None, "x", "<")]
    found = {r.page_id: r.text for r in html_text.extracted(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {k: f"{sentence(k, 12)}\n\nmore" for k in range(8)} | {9: "", None: "<"}
    assert html_text.main_text("<main><h1>T</h1><p>a  b<ul><li>1<li>2</ul><script>'<p>'</script></main>x") == "T\n\na b\n\n1\n\n2"


def test_short_pages_lose_long_menus_and_copies_stay(spark):
    menu = f"<div class=top>{sentence(1, 60)}</div>"
    made = [(k, f"http://a.example/{k}", f"{menu}<p>{sentence(k, 5)} {k}</p>") for k in range(8)]
    made += [(k, f"http://b.example/{k}", f"<p>{sentence(9, 30)}</p>") for k in range(10, 18)]
    found = {r.page_id: r.text for r in html_text.extracted(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {k: f"{sentence(k, 5)} {k}" for k in range(8)} | {k: sentence(9, 30) for k in range(10, 18)}


def test_names_of_elements_do_not_cost_the_article():
    for start, end in (("<div class='post has-sidebar'>", "</div>"), ("<form id=all>", "</form>"), ("<div class=widget><article>", "</article></div>")):
        assert html_text.main_text(f"<div class=menu>m</div>{start}<p>own text</p>{end}<div id=comments>c</div>") == "own text"
    code = "<article><pre>a = 1 <span class='hljs-comment'># one</span> <i class=comment># two</i></pre><div class=ad>no</div></article>"
    assert html_text.main_text(code) == "a = 1 # one # two"


def test_lines_of_many_sites_stay_once(spark):
    made = [(k, f"own {k}\nshared\n\nrare {k // 3}", f"s{k}") for k in range(12)] + [(20, None, None)]
    found = line_spread.without_shared_lines(spark.createDataFrame(made, "doc_id long, text string, source string"))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts == {k: (f"own {k}\nshared\n\nrare 0" if k == 0 else f"own {k}\n\nrare {k // 3}") for k in range(12)} | {20: ""}


def test_licence_notices_of_new_wording():
    model = licenses.train([sentence(k, 15) for k in range(200)])
    assert model.find(b"This file is released under the Apache License, Version 2.0.")[0] == "Apache"
    assert model.find(b"Text is available under CC BY-SA 4.0")[0] == "CC-BY-SA"
    assert model.find(b"Licensed under the Zebra Sharing License 7.")[0] == "unknown"
    assert model.find(sentence(3, 40).encode()) is None and model.find(b"") is None


def test_licence_texts_are_wrapped():
    model = licenses.train([sentence(k, 15) for k in range(200)])
    mit = b"""# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights"""
    bsd = b""" * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    for text, family in ((mit, "MIT"), (bsd, "BSD")):
        found = licenses.notices(model, [b"int a;", b"", *text.split(b"\n"), b"#", b"int b;"])
        assert family in {f[1] for f in found}
    lines = [sentence(3, 9).encode(), b"Released under the MIT License.", b"Text is available under CC BY-SA 4.0"]
    assert [(f[0], f[1], f[4]) for f in licenses.notices(model, lines)] == [(1, "MIT", lines[1].decode()), (2, "CC-BY-SA", lines[2].decode())]


def test_ordinary_paragraphs_are_whole_and_from_anywhere(spark):
    lines = [sentence(k, 600) for k in range(4)]
    made = spark.createDataFrame([(1, "\n\n".join(lines)), (2, None)], "doc_id long, text string")
    assert sorted(licenses.ordinary_paragraphs(made, 5)) == sorted(lines)


def test_documents_run_over_token_files(spark, tmp_path):
    import numpy as np

    lengths = [3, 0, 12, 1, 30, 2]
    stream = np.concatenate([np.append(np.ones(n), 0) for n in lengths] + [np.ones(4)]).astype("<u2").tobytes()
    for k, at in enumerate(range(0, len(stream), 14)):
        (tmp_path / f"{k:03}").write_bytes(stream[at : at + 14])
    found = token_files.document_lengths(spark, str(tmp_path)).orderBy("document").collect()
    starts = [sum(n + 1 for n in lengths[:k]) for k in range(len(lengths) + 1)]
    assert [(r.document, r.start, r.n_tokens) for r in found] == [(k, s, n) for k, (s, n) in enumerate(zip(starts, [*lengths, 4]))]


def test_documents_run_over_blocks_of_one_token_file(spark, tmp_path, monkeypatch):
    import numpy as np

    lengths = [5000, 0, 70000, 1, 12345, 2] * 3
    np.concatenate([np.append(np.ones(n), 0) for n in lengths]).astype("<u2").tofile(tmp_path / "all")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    monkeypatch.setattr(token_files, "RECORD_BYTES", 2)
    conf.set("mapreduce.input.fileinputformat.split.maxsize", "90000")
    try:
        found = token_files.document_lengths(spark, str(tmp_path), block_bytes=30000)
        assert found.select("stream").distinct().count() == 1
        found = found.orderBy("document").collect()
    finally:
        conf.unset("mapreduce.input.fileinputformat.split.maxsize")
    assert [(r.start, r.n_tokens) for r in found] == [(sum(n + 1 for n in lengths[:k]), n) for k, n in enumerate(lengths)]


def test_token_files_over_two_gigabytes(spark, tmp_path):
    """The sparse file takes no disk; without a separator, it is one document."""
    with open(tmp_path / "all", "wb") as file:
        file.truncate((2 << 30) + 4096)
    found = token_files.document_lengths(spark, str(tmp_path), separator=1).collect()
    assert [(r.document, r.start, r.n_tokens) for r in found] == [(0, 0, (1 << 30) + 2048)]


def test_word_hashes_follow_words():
    for text in (b"", b" ", b"a", b"ab ba ab\x0b a\n", b"ab " * 200000, b"x" * 400000 + b" y x"):
        words, hashes = text.split(), word_hashes(text).tolist()
        assert len(words) == len(hashes) and len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
