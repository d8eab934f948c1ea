"""Toxicity of whole texts by a weighted lexicon matched with one automaton.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits or signs inside words become the letters they stand for.  An
Aho-Corasick automaton then finds every lexicon stem in one pass.  Of the
stems that start a word the longest counts, and exception phrases take their
words out.  The sum of weights, normalised by length, gives the score.

Stems and weights are learned from labelled texts: every beginning of a word
is weighed by how much more often toxic texts hold it than clean ones, so a
longer, harmless word outweighs the shorter stem it starts with.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspace.llm.text import text_slices

#: Greek and Cyrillic letters that look like Latin ones, one to one.
LOOK_ALIKES = str.maketrans("αβεικνορτυχабвеікмнорѕтухјһԁ", "abeiknoptuxabbeikmhopstyxjhd")
#: Digits and signs used for letters.
SUBSTITUTES = str.maketrans("0134578@$!", "oieastbasi")
OTHER_ALPHABET = re.compile("[Ͱ-ԯ]")
#: Substitutes before a letter, or after one at the end of a word, where "!" ends a sentence instead.
INSIDE_WORD = re.compile(r"[0134578@$!]+(?=[^\W\d_])|(?<=[^\W\d_])[0134578@$]+(?!\w)")
#: Full-width forms of the ASCII characters stand in the same order.
FULL_WIDTH = {code + 0xFEE0: code for code in range(0x21, 0x7F)}
WIDE = re.compile("[\uff01-\uff5e]")
WORD = re.compile(r"[^\W\d_]+")
#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish", "sore loser", "pond scum")
STEM = range(3, 11)


def fold(text: str) -> str:
    """Lower case, with look-alike letters and substituted digits undone."""
    if WIDE.search(text):
        text = text.translate(FULL_WIDTH)
    text = text.lower()
    if OTHER_ALPHABET.search(text):
        text = text.translate(LOOK_ALIKES)
    return INSIDE_WORD.sub(lambda match: match[0].translate(SUBSTITUTES), text)


@dataclass(frozen=True)
class ToxicityModel:
    """Stems with weights, harmless phrases, and the coefficients that turn features into a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, ...] = ()

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in {**self.weights, **dict.fromkeys(map(fold, self.exceptions))}.items():
            found.add_word(term, (len(term), weight))
        found.add_word("\x00", (1, 0.0))
        found.make_automaton()
        return found


def features(text: str, automaton: ahocorasick.Automaton) -> tuple[float, ...]:
    """Length-normalised weight of the lexicon words of a text."""
    folded = fold(text)
    length = len(folded) / 6 + 1
    longest: dict[int, tuple[int, float]] = {}
    harmless: list[tuple[int, int]] = []
    for end, (size, weight) in automaton.iter(folded):
        start = end - size + 1
        if start and folded[start - 1].isalpha():
            continue
        if weight is None:
            harmless.append((start, end))
        elif size > longest.get(start, (0, 0.0))[0]:
            longest[start] = size, weight
    hits = [(folded[start:start + size], weight) for start, (size, weight) in longest.items()
            if not any(low <= start <= high for low, high in harmless)]
    total = max(0.0, sum(weight for _, weight in hits))
    bad = {stem for stem, weight in hits if weight > 0}
    return 1.0, np.log1p(total), np.log1p(1000 * total / (length + 20)), np.log1p(len(bad)), np.log(length)


def learn_lexicon(labelled: DataFrame, least_texts: int = 8, least_weight: float = 1.0, sure: float = 3.0) -> dict[str, float]:
    """Log odds of word beginnings in toxic against clean texts.

    All stems count that stand in at least ``least_texts`` texts and whose odds
    exceed ``least_weight`` and ``sure`` times their standard error.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            toxic = batch.column("toxic").to_pylist()
            for start, texts in text_slices(batch.column("text")):
                for at, text in enumerate(texts, start):
                    words = set(WORD.findall(fold(text.decode())))
                    stems = {word[:size] for word in words for size in STEM if size <= len(word)}
                    seen[toxic[at]].update(["", *stems])
        stems = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *(pa.array([side[stem] for stem in stems], pa.int64()) for side in seen)],
            names=["stem", "clean", "toxic"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "stem string, clean long, toxic long").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = counts.filter("stem = ''").first()
    if totals is None or not totals["clean"] or not totals["toxic"]:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (totals["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (totals["clean"] + 1))
    weighed = counts.filter(f"stem <> '' and clean + toxic >= {least_texts}").withColumn("weight", odds).withColumn(
        "telling", (odds >= least_weight) & (odds >= sure * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))))
    found = {row["stem"]: row["weight"] for row in weighed.filter("telling").collect()}
    # Longer words that are no sign of toxicity although they start with a stem that is one.
    starts = sorted({stem[:STEM.start] for stem in found})
    begun = labelled.sparkSession.createDataFrame([(start,) for start in starts], "start string")
    harmless = weighed.filter("not telling").join(begun, F.col("stem").substr(1, STEM.start) == F.col("start"), "left_semi")
    found.update({row["stem"]: 0.0 for row in harmless.collect()
                  if any(row["stem"][:size] in found for size in range(STEM.start, len(row["stem"])))})
    return found


def fit_coefficients(rows: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small ridge."""
    beta = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-2 * np.eye(len(beta))
        beta += np.linalg.solve(curve, rows.T @ (toxic - chance) - 1e-2 * beta)
    return tuple(beta.tolist())


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_training: int = 20_000,
                   exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """A model of ``labels.toxic`` (0 or 1) learned from at most about ``max_training`` labelled texts.

    A hash of doc_id chooses them.  Null labels teach nothing; without both
    kinds of labels the lexicon is empty and every score is 0.
    """
    usable = labels.filter("doc_id is not null and toxic in (0, 1)").selectExpr("cast(doc_id as long) doc_id", "cast(toxic as int) toxic")
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_training / max(1, usable.count())
    if share < 1:
        usable = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").join(F.broadcast(usable), "doc_id")
    weights = learn_lexicon(labelled)
    if not weights:
        return ToxicityModel({}, exceptions)
    model = ToxicityModel(weights, exceptions)
    rows = text_features(labelled, model, "toxic", "int").toPandas()
    found = np.array(rows["features"].tolist())
    return ToxicityModel(weights, exceptions, fit_coefficients(found, rows["toxic"].to_numpy()))


def text_features(docs: DataFrame, model: ToxicityModel, key: str, kind: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key)[start:start + len(texts)],
                     pa.array([features(text.decode(), automaton) for text in texts], pa.list_(pa.float64()))],
                    names=[key, "features"])

    return docs.select(key, "text").mapInArrow(read, f"{key} {kind}, features array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of every row's whole text.

    Null and empty texts score as texts without lexicon words.  Repeated rows
    keep their own rows; extra columns are ignored.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    found = text_features(rows, model, "doc_id", "long")
    if not model.coefficients:
        return found.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    total: Column = sum((F.col("features")[at] * value for at, value in enumerate(model.coefficients)), F.lit(0.0))
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
