"""Fingerprints against exact set overlaps, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tagspace.llm.fingerprints import SHINGLE_WORDS, add_fingerprints, likeness, near_copies


def runs(text):
    words = text.lower().split()
    return {tuple(words[max(0, end - SHINGLE_WORDS):end]) for end in range(1, len(words) + 1)}


def test_likeness_estimates_the_overlap(spark):
    chooser = random.Random(8)
    pairs = []
    for _ in range(300):
        words = [str(chooser.randrange(10_000)) for _ in range(chooser.randrange(1, 200))]
        keep = chooser.randrange(len(words) + 1)
        pairs.append((" ".join(words), " ".join(words[:keep] + [str(chooser.randrange(10_000)) for _ in range(10)])))
    table = spark.createDataFrame(pairs, "a string, b string").withColumn("c", F.monotonically_increasing_id())
    rows = add_fingerprints(table, ["a", "b"]).withColumn("near", likeness("a_fingerprint", "b_fingerprint")).orderBy("c").collect()
    exact = np.array([len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for a, b in pairs])
    found = np.array([row["near"] for row in rows])
    assert abs(found - exact).max() < 0.2 and abs(found - exact).mean() < 0.04
    assert abs((found - exact).mean()) < 0.01


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "One\t", "one", "word " * 300_000, "word word word word word"]
    docs = spark.createDataFrame([(text, at, b"x") for at, text in enumerate(texts)], "text string, near int, text_print binary")
    rows = {row["near"]: bytes(row["text_fingerprint"]) for row in add_fingerprints(docs, ["text"]).collect()}
    assert len(rows) == 8 and rows[0] == rows[1] == rows[2] != rows[3]
    assert rows[3] == rows[4] == rows[5] and rows[6] == rows[7] != rows[3]
    assert add_fingerprints(docs.limit(0), ["text"]).collect() == []


def test_near_copies_match_comparing_all(spark):
    """Families of one text with a few words changed at the end, so that overlaps lie on both sides of 80 %."""
    chooser = random.Random(16)
    word = lambda: str(chooser.randrange(100_000))
    families = [[word() for _ in range(100)] for _ in range(6)]
    texts = [" ".join(family[:keep] + [word() for _ in range(100 - keep)])
             for family in families for keep in chooser.choices([99, 97, 94, 80, 60], k=12)] + ["", None, " ", "one", "one", "ONE"]
    chooser.shuffle(texts)
    sets = [runs(text or "") for text in texts]
    expected = []
    for at, text in enumerate(texts):
        equal = next(other for other in range(at + 1) if (texts[other] or "") == (text or ""))
        near = (other for other in range(at) if expected[other] == other and sets[at]
                and len(sets[at] & sets[other]) >= 0.8 * len(sets[at] | sets[other]))
        expected.append(expected[equal] if equal < at else next(near, at))
    docs = spark.createDataFrame([(at, text, 1) for at, text in enumerate(texts)] + [(None, "one", 1)], "doc_id long, text string, first_id int")
    found = dict(map(tuple, near_copies(docs).collect()))
    assert [found[at] for at in range(len(texts))] == expected and len(found) == len(texts)
    assert near_copies(docs.limit(0)).collect() == []
