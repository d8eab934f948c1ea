"""The containment search against a comparison of every document with every item, on words made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tagspace.llm import decontamination


def shingles(text, size):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[at:at + size]) for at in range(len(words) - size + 1)}


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_matches_all_pairs(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_rows)
    chooser = random.Random(8)
    word = lambda: f"w{chooser.randrange(500)}"
    items = [(at, " ".join(word() for _ in range(size))) for at, size in enumerate([1, 2, 3, 4, 5, 6, 9, 14, 30, 60, 120, 400])]
    docs = []
    for at in range(150):
        words = [word() for _ in range(chooser.randrange(200))]
        for _, item in chooser.sample(items, 3):
            copy = item.upper().split()
            for _ in range(chooser.randrange(4)):
                copy[chooser.randrange(len(copy))] = word()
            place = chooser.randrange(len(words) + 1)
            words[place:place] = copy
        docs.append((at, ", ".join(words)))
    expected = {}
    for doc, text in docs:
        for item, wanted in items:
            size = min(5, len(wanted.split()))
            of_item = shingles(wanted, size)
            shared = len(of_item & shingles(text, size))
            if 100 * shared >= 80 * len(of_item):
                expected[doc, item] = shared, len(of_item)
    found = decontamination.find_benchmark_items(
        spark.createDataFrame([*docs, (900, None), (901, "")], "doc_id long, text string"),
        spark.createDataFrame([*items, (90, None), (91, " ")], "item_id long, text string")).collect()
    assert len(expected) > 150
    assert {(r["doc_id"], r["item_id"]): (r["shared"], r["item_shingles"]) for r in found} == expected
    assert len(found) == len(expected)
