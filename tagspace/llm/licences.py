"""Licence notices in whole texts, found through a positional index of rare licence words.

Every template (a notice's wording with its label) is indexed under its words.
A text is looked up by the templates' rarest words, rated by inverse document
frequency over the whole corpus; each hit fixes where the template would have
to start.  Starts on which enough of the template's words agree are then
checked for the key phrases that the licence cannot do without.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tagspace.llm.text import text_slices


@dataclass(frozen=True)
class Template:
    """A notice: its label, wording, and the phrases that must stand in the text near it."""

    label: str
    wording: str
    phrases: tuple[str, ...]


#: Phrases that name a licence outright; every place of one is counted.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual wordings of licence notices.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "version 2 0")),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files", ("permission is hereby granted free of charge",)),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", ("gnu general public license", "version 3")),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", ("gnu general public license", "version 2")),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as "
             "published by the free software foundation", ("gnu general public license",)),
    Template("lgpl", "under the terms of the gnu lesser general public license", ("gnu lesser general public license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc0", "to the extent possible under law the author has waived all copyright", ("waived all copyright",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
)

#: ASCII bytes that are neither digits nor lower-case letters part words.
SEPARATORS = bytes(32 if b < 48 or 58 <= b < 97 or 123 <= b < 128 else b for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words of digits, letters (A-Z lower-cased) and anything beyond ASCII."""
    return text.lower().translate(SEPARATORS).split()


class LicenceIndex:
    """Postings of the templates' rarest words with their positions."""

    def __init__(self, templates: tuple[Template, ...], document_frequency: dict[bytes, int], documents: int, anchors: int):
        rarity = lambda word: math.log((documents + 1) / (document_frequency.get(word, 0) + 1))
        self.templates = [(t, plain_words(t.wording.encode()), [plain_words(p.encode()) for p in t.phrases]) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words, _) in enumerate(self.templates):
            for word in sorted(set(words), key=lambda w: (-rarity(w), w))[:anchors]:
                self.postings[word] += [(number, at) for at, other in enumerate(words) if other == word]
        self.weights = [sum(map(rarity, words)) for _, words, _ in self.templates]
        self.rarity = rarity

    def search(self, words: list[bytes], places: dict[bytes, list[int]]) -> dict[str, float]:
        """Best share of a template's rarity that stands in place, by label."""
        votes = Counter((number, at - offset) for word, found in places.items()
                        for number, offset in self.postings.get(word, ()) for at in found)
        best: dict[str, float] = {}
        for (number, start), agreeing in votes.items():
            template, wording, phrases = self.templates[number]
            if agreeing < 2 and len(wording) > 1:
                continue
            low = max(0, start)
            window = words[low:start + 2 * len(wording)]
            if not all(starts(window, phrase) for phrase in phrases):
                continue
            in_place = sum(self.rarity(word) for at, word in enumerate(wording, start)
                           if 0 <= at < len(words) and words[at] == word)
            share = in_place / self.weights[number] if self.weights[number] else 1.0
            best[template.label] = max(best.get(template.label, 0.0), min(1.0, share))
        return best


def starts(words: list[bytes], phrase: list[bytes], first: list[int] | None = None) -> list[int]:
    """Where a phrase's words stand one after another; ``first`` may name the places of its first word."""
    candidates = first if first is not None else [at for at, word in enumerate(words) if word == phrase[0]]
    return [at for at in candidates if words[at:at + len(phrase)] == phrase]


def scan_licences(docs: DataFrame, names: dict[str, str] = NAMES, notices: tuple[Template, ...] = NOTICES,
                  anchors: int = 4, least: float = 0.6) -> DataFrame:
    """Licence names and notices in every row's whole text.

    Returns doc_id, n_words, n_base (places of all ``names``), first_word and
    last_word (the first and last such place, counted in words from 0),
    base_labels, labels (the notices' labels too; distinct, sorted, joined by
    commas) and score (1 if a name stands in the text, else the best share of
    a notice, rare words weighing more).  A notice counts from ``least`` on.

    Null and empty texts have no words, empty labels and score 0.  Repeated
    rows keep their own rows; extra columns are ignored.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    vocabulary = {word for template in notices for word in plain_words(template.wording.encode())}

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts_read = Counter(), 0
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                texts_read += len(texts)
                for text in texts:
                    found.update(vocabulary.intersection(plain_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *found], pa.binary()), pa.array([texts_read, *found.values()], pa.int64())], names=["word", "n"])

    counts = rows.select("text").mapInArrow(frequencies, "word binary, n long").groupBy("word").sum("n").collect()
    frequency = {bytes(word) if word is not None else None: n for word, n in counts}
    index = LicenceIndex(notices, frequency, frequency.get(None, 0), anchors)
    phrases = [(plain_words(name.encode()), label) for name, label in names.items()]
    wanted = frozenset([*index.postings, *(phrase[0] for phrase, _ in phrases)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                columns = zip(*(scan_text(plain_words(text)) for text in texts), strict=True)
                columns = [pa.array(values, field.type) for values, field in zip(columns, list(schema)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:start + len(texts)], *columns], schema=schema)

    def scan_text(words: list[bytes]) -> tuple:
        if wanted.isdisjoint(words):
            return len(words), 0, None, None, "", "", 0.0
        places = defaultdict(list)
        for at, word in enumerate(words):
            if word in wanted:
                places[word].append(at)
        found = [(at, label) for phrase, label in phrases for at in starts(words, phrase, places.get(phrase[0], []))]
        own = {label for _, label in found}
        notices_found = {label: share for label, share in index.search(words, places).items() if share >= least}
        return (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
                ",".join(sorted(own)), ",".join(sorted(own | set(notices_found))),
                1.0 if found else max(notices_found.values(), default=0.0))

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])
    return rows.mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                 "base_labels string, labels string, score double")
