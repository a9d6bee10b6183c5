"""Finding licence notices in documents, in single lines and in wrapped ones.

A logistic regression on words and word pairs tells licence families apart. It is trained on
notices that the templates below give, whole and damaged, and on ordinary paragraphs of the
corpus. A prediction counts if its calibrated probability is high enough and the paragraph
really has most of a template's word pairs; other paragraphs that read like a notice are
reported as of an unknown family.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.llm.common import map_rows, text_bytes

#: Names by which notices refer to a licence, and sentences of its text.
FAMILIES = {
    "MIT": ["MIT License", "MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files, to deal in the Software without restriction"],
    "Apache": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache License 2.0",
               "you may not use this file except in compliance with the License"],
    "BSD": ["BSD License", "3-Clause BSD License", "BSD 2-Clause license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License version 2", "GPL v3", "GPLv2",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
            " Free Software Foundation"],
    "LGPL": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License", "LGPL v3"],
    "AGPL": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "AGPL v3"],
    "MPL": ["Mozilla Public License, version 2.0", "Mozilla Public License", "MPL 2.0"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC BY-NC 3.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0": ["CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
}
NOTICES = ("{}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under {}.",
           "This work is licensed under the {}.", "Distributed under the terms of the {}.", "The code is available under the {}.")
OTHER_NAMES = ("Acme Public License", "our own terms", "Sample Community License 1.0", "vendor license agreement")
ORDINARY = ("All rights reserved.", "He lost his driving license.", "The license fee is due in May.", "Copyright law is old.",
            "A version of this work was released last year.", "It is distributed in the north.", "This work is under way.")
#: Documents of the corpus in the training set, and paragraphs of each, at most; the rest of the set has a fixed size.
SAMPLED_DOCUMENTS, SAMPLED_PARAGRAPHS = 500, 10
LEAST_PROBABILITY, LEAST_MATCH = 0.5, 0.6
#: Lines are joined up to so many words, twice those of the longest template.
JOINED_WORDS = 2 * max(len(name.split()) for names in FAMILIES.values() for name in names)
#: A line of these alone parts paragraphs, also within a comment.
_MARKS = b" \t\r\f\v*#/;%-<>!"

_WORD = re.compile(rb"[a-z0-9]+(?:\.[0-9]+)*")
_NOTICE = re.compile(rb"licen[sc]|copyright|gpl|creative commons|cc by|cc0|redistribut|hereby granted")


def grams(text: bytes) -> list[bytes]:
    words = _WORD.findall(text.lower())
    return words + [a + b" " + b for a, b in zip(words, words[1:])]


@dataclass
class Classifier:
    classes: list[str]  # families, then "unknown" and "none"
    features: dict[bytes, int]
    weights: np.ndarray
    temperature: float
    templates: list[list[frozenset[bytes]]]

    def probabilities(self, rows: list[list[int]]) -> np.ndarray:
        scores = np.array([self.weights[r].sum(axis=0) for r in rows]) / self.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def find(self, paragraph: bytes) -> tuple[str, float, float] | None:
        """Family, probability and template match of a notice; None for other paragraphs."""
        known = [self.features[g] for g in set(grams(paragraph)) if g in self.features]
        if not known:
            return None
        chances = self.probabilities([[0, *known]])[0]
        best = int(chances.argmax())
        if self.classes[best] == "none":
            return None
        own = frozenset(grams(paragraph))
        match = max((len(own & t) / len(t) for t in self.templates[best]), default=0.0) if best < len(self.templates) else 0.0
        if chances[best] >= LEAST_PROBABILITY and match >= LEAST_MATCH:
            return self.classes[best], float(chances[best]), match
        return ("unknown", float(chances[best]), match) if _NOTICE.search(paragraph.lower()) else None


def notices(model: Classifier, lines: list[bytes]) -> list[tuple[int, str, float, float, str]]:
    """First line, family, probability, match and text of each notice in ``lines``.

    A notice is a line or a run of lines without an empty one between. Of runs that overlap, the
    one with most of a template counts, and the shortest of those.
    """
    words = [len(_WORD.findall(line.lower())) for line in lines]
    single = [model.find(line) if line.strip() else None for line in lines]
    runs = [(-f[2], 1, k, f) for k, f in enumerate(single) if f and f[0] != "unknown"]
    hinted = [bool(_NOTICE.search(line.lower())) for line in lines]
    for start, line in enumerate(lines):
        end, total = start, 0
        while end < len(lines) and lines[end].strip(_MARKS) and total < JOINED_WORDS:
            total += words[end]
            end += 1
            if end - start > 1 and any(hinted[start:end]):
                found = model.find(b" ".join(lines[start:end]))
                if found and found[0] != "unknown":
                    runs.append((-found[2], end - start, start, found))
    taken: set[int] = set()
    chosen = []
    for _, length, start, found in sorted(runs):
        if taken.isdisjoint(range(start, start + length)):
            taken.update(range(start, start + length))
            chosen.append((start, *found, b"\n".join(lines[start : start + length]).decode()))
    chosen += [(k, *f, lines[k].decode()) for k, f in enumerate(single) if f and k not in taken]
    return sorted(chosen)


def _damaged(text: str, random: np.random.Generator) -> str:
    """The text with some words lost and ordinary ones around it."""
    words = [w for w in text.split() if random.random() > 0.08]
    return " ".join([*random.choice(["see", "file", "note", "project", "2021", "by", "the"], random.integers(0, 4)), *words])


def train(ordinary: list[str], steps: int = 400) -> Classifier:
    """Fits the classifier on notices and ``ordinary`` paragraphs; a fifth of the rows sets the temperature."""
    random = np.random.default_rng(3)
    classes = [*FAMILIES, "unknown", "none"]
    named = [*FAMILIES.values(), list(OTHER_NAMES)]
    rows = [(n.format(name) if len(name) < 80 else name, k) for k, names in enumerate(named) for name in names for n in NOTICES]
    rows += [(_damaged(text, random), k) for text, k in rows for _ in range(3)]
    plain = [*ORDINARY * 8, *(p for p in ordinary if not _NOTICE.search(p.lower().encode()))]
    rows += [(p, len(classes) - 1) for p in plain]
    features: dict[bytes, int] = {b"": 0}  # the bias, on in every row
    for text, k in rows:
        if k < len(classes) - 1 or text in ORDINARY:
            for g in grams(text.encode()):
                features.setdefault(g, len(features))
    table = np.zeros((len(rows), len(features)), np.float32)
    table[:, 0] = 1
    for i, (text, _) in enumerate(rows):
        table[i, [features[g] for g in set(grams(text.encode())) if g in features]] = 1
    truth = np.eye(len(classes), dtype=np.float32)[[k for _, k in rows]]
    test = random.random(len(rows)) < 0.2

    def softmax(scores: np.ndarray) -> np.ndarray:
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    weights, squares = np.zeros((len(features), len(classes)), np.float32), 1e-4
    x, y = table[~test], truth[~test]
    for _ in range(steps):
        slope = x.T @ (softmax(x @ weights) - y) / len(x) + 1e-5 * weights
        squares = squares + slope * slope
        weights -= 0.3 * slope / np.sqrt(squares)
    scores = table[test] @ weights
    loss = {t: -np.log((softmax(scores / t) * truth[test]).sum(axis=1) + 1e-9).mean() for t in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)}
    templates = [[frozenset(grams(name.encode())) for name in names] for names in FAMILIES.values()]
    return Classifier(classes, features, weights, min(loss, key=loss.get), templates)


def ordinary_paragraphs(docs: DataFrame, sampled_documents: int) -> list[str]:
    """Whole paragraphs from anywhere in sampled documents, up to SAMPLED_PARAGRAPHS of each, chosen by hashes."""
    sample = docs.select("text", F.xxhash64("doc_id", "text").alias("order")).filter("text is not null")
    # The driver gets the least hashes of each partition, then the texts of the least ones alone.
    chosen = [order for (order,) in sample.select("order").orderBy("order").limit(sampled_documents).collect()]
    least = sample.filter(F.col("order") <= (chosen[-1] if chosen else 0)).groupBy("order")
    whole = F.filter(F.split("text", "\n"), lambda p: F.trim(p) != "")
    mixed = F.array_sort(F.transform(whole, lambda p, k: F.struct(F.xxhash64(p, k).alias("order"), p.alias("text"))))
    texts = sorted(least.agg(F.min(F.slice(mixed, 1, SAMPLED_PARAGRAPHS).getField("text"))).collect())
    return [p for _, found in texts for p in found if p.strip()]


def license_notices(docs: DataFrame, sampled_documents: int = SAMPLED_DOCUMENTS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_paragraphs, families, notices``.

    ``notices`` has ``paragraph`` (its number, from 0), ``family, probability, match`` and ``text`` for each
    notice; ``families`` are the distinct ones in order. Paragraphs are lines that aren't blank; a
    notice that is wrapped over several has the number of the first. A
    null text has none. ``sampled_documents`` bounds the ordinary texts in the training set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(ordinary_paragraphs(docs, sampled_documents)))

    def rows(batches: Iterator[dict]) -> Iterator[tuple]:
        model = shared.value
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                lines = text.split(b"\n")
                numbers = list(accumulate((bool(line.strip()) for line in lines), initial=0))
                found = [(numbers[k], *f) for k, *f in notices(model, lines)]
                named = [dict(zip(("paragraph", "family", "probability", "match", "text"), f)) for f in found]
                yield doc_id, numbers[-1], sorted({f[1] for f in found}), named

    return map_rows(
        docs.select("doc_id", text_bytes().alias("text")), rows,
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_paragraphs long, families array<string>,"
        " notices array<struct<paragraph: long, family: string, probability: double, match: double, text: string>>",
    )
