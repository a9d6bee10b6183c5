"""Large groups of texts that are nearly similar enough, against all pairs."""

import random

import numpy as np
import pytest

from slicewise.llm import near_dedup


def groups(sets, percent=80):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    return [min(k for k, other in enumerate(root) if other == r) for r in root]


def variants(seed, count, changed, words=60):
    """Made-up texts: one text with ``changed`` words replaced, differently each time."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(10**6)}" for _ in range(words)]
    for _ in range(count):
        own = list(base)
        for at in draw.sample(range(words), draw.choice(changed)):
            own[at] = f"v{draw.randrange(10**6)}"
        yield own


def test_links_connect_what_all_pairs_connect():
    texts = [t for seed in range(4) for t in variants(seed, 40, (1, 2, 3, 4, 5))]
    sets = [set(zip(t, t[1:])) for t in texts]
    hashes = [near_dedup.shingles(" ".join(t).encode()) for t in texts]
    want = groups(sets)
    root = np.arange(len(texts))
    for a, b in near_dedup.connecting_links(hashes, root.copy(), np.ones(len(texts), bool), 80):
        assert root[a] != root[b]
        root[root == root[b]] = root[a]
    assert len(set(zip(root, want))) == len(set(root)) == len(set(want))


@pytest.mark.parametrize("part_hashes", [600, 1 << 20])
def test_no_link_is_lost_in_a_group_cut_into_parts(spark, monkeypatch, part_hashes):
    monkeypatch.setattr(near_dedup, "PART_HASHES", part_hashes)
    monkeypatch.setattr(near_dedup, "CENTRES", 2)
    texts = [t for seed, changed in enumerate([(1, 2), (3, 4, 5), (4, 5)]) for t in variants(seed, 50, changed)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs).collect()}
    want = groups([set(zip(t, t[1:])) for t in texts])
    assert 10 < len(set(want)) < 140
    assert found == dict(enumerate(want))
