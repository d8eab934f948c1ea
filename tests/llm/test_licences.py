"""Licence names against a plain search at every word, on texts made up for the test."""

from __future__ import annotations

import random
import re

from tagspace.llm import licences

NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    found = [(at, label) for at in range(len(words)) for name, label in NAMES.items() if words[at:at + len(name.split())] == name.split()]
    starts = [at for at, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def test_names_match_a_search_at_every_word(spark):
    chooser = random.Random(12)
    parts = ["GNU", "general", "Public", "license", "apache", "CC", "by", "MIT", "é", "2", "GNU General Public License", "cc-by", "İ"]
    texts = [None, "", *("".join(chooser.choice(parts) + chooser.choice([" ", "\n", "-", ", ", ""]) for _ in range(40)) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licences.scan_licences(docs).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows] == list(map(places, texts))
