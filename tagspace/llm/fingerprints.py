"""Fingerprints of whole texts that agree as often as the texts' word sequences overlap.

A text's set holds, for each of its words, that word with up to four before
it, lower-cased.  Each of ``PERMUTATIONS`` universal hash functions
``a * x + b`` orders the set anew, and the fingerprint keeps two bytes of the
least member in each order.  Two fingerprints therefore agree in a place with
the probability that a random member of both sets together is in both, their
Jaccard similarity, which the share of equal places estimates within about
0.04.

:func:`near_copies` finds copies among all texts of a table: fingerprints are cut
into bands, texts that share a band meet in a join, and their similarity is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tagspace.llm.text import hash_words, lower_words, mix, text_slices
from tagspace.session import checkpoint_dir

PERMUTATIONS = 128
SHINGLE_WORDS = 5
#: Places per band; texts that overlap by 80 % miss all 21 bands once in 600 times.
BAND_PLACES = 6
#: Bytes of texts whose words are held at once.
PART_BYTES = 2 << 20


def hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Factors (odd, so that each function permutes the 64-bit numbers) and summands."""
    numbers = mix(np.arange(2 * PERMUTATIONS, dtype=np.uint64), 13)
    return numbers[:PERMUTATIONS] | np.uint64(1), numbers[PERMUTATIONS:]


def shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of up to ``size`` words that end at each word of each text, and the words per text."""
    words, counts = hash_words([lower_words(text) for text in texts])
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    runs = mix(words, 0)
    for back in range(1, size):
        runs[back:] += np.where(place[back:] >= back, mix(words[:-back], back), np.uint64(0))
    return runs, counts


def signatures(texts: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 16-bit values per text; those of texts without words are 0."""
    runs, counts = shingles(texts, size)
    rows = np.zeros((len(texts), PERMUTATIONS), np.uint16)
    filled = np.flatnonzero(counts)
    if len(filled):
        starts = (np.cumsum(counts) - counts)[filled]
        for at, (factor, summand) in enumerate(zip(*hash_functions(), strict=True)):
            rows[filled, at] = mix(np.minimum.reduceat(runs * factor + summand, starts), 17) & np.uint64(0xFFFF)
    return rows


def add_fingerprints(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with ``<column>_fingerprint`` (binary) in place of each text column named.

    Equal texts have equal fingerprints.  A null text counts as an empty one,
    and all texts without words share one fingerprint.  Texts of any length
    are read whole.  Repeated rows and other columns stay as they are.
    """
    others = [name for name in df.columns if name not in columns]
    types = [f"`{name}` {df.schema[name].dataType.simpleString()}" for name in others]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[bytes, bytes] = {}
            prints = []
            for name in columns:
                found = []
                for _, texts in text_slices(batch.column(name), PART_BYTES):
                    new = [text for text in dict.fromkeys(texts) if text not in known]
                    known.update(zip(new, map(bytes, signatures(new)), strict=True))
                    found += [known[text] for text in texts]
                prints.append(pa.array(found, pa.binary()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *prints],
                                             names=[*others, *(f"{name}_fingerprint" for name in columns)])

    typed = df.select(*others, *(F.col(name).cast("string") for name in columns))
    return typed.mapInArrow(fingerprint, ", ".join([*types, *(f"`{name}_fingerprint` binary" for name in columns)]))


def likeness(one: str | Column, other: str | Column) -> Column:
    """Share of equal places of two fingerprints, from 0 to 1; null if one is null."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        both = left.notna() & right.notna()
        sides = [np.frombuffer(b"".join(side[both]), np.uint16).reshape(-1, PERMUTATIONS) for side in (left, right)]
        shares = pd.Series(np.nan, index=left.index)
        shares[both] = (sides[0] == sides[1]).mean(axis=1)
        return shares.astype("Float64").where(both)

    return compare(one, other)


@F.pandas_udf(DoubleType())
def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of two texts' full sets."""
    found = []
    for pair in zip(left, right, strict=True):
        one, other = (np.unique(shingles([text.encode()], SHINGLE_WORDS)[0]) for text in pair)
        common = len(np.intersect1d(one, other, assume_unique=True))
        found.append(common / max(1, len(one) + len(other) - common))
    return pd.Series(found, dtype=float)


def near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The document that each one copies: doc_id and original_id, one row per doc_id.

    In the order of doc_id, a document is an original unless its set overlaps
    that of an earlier original by ``least``; then it is a copy of such
    a one, and an original is its own.  Documents of equal text share their
    first one's original.  Texts without words copy only their equals.  Rows without a
    doc_id take no part; of rows with the same doc_id the first text counts.

    Each round settles the documents that come first in all their buckets as
    originals and compares the rest of these buckets with them alone, so a
    group of any size costs one comparison per member and original.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.min(F.col("text").cast("string")), F.lit("")).alias("text"))
    classes = texts.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("doc_id").alias("first_id"))
    members = texts.select("doc_id", F.sha2("text", 256).alias("digest")).join(classes, "digest").select("doc_id", "first_id").checkpoint()
    distinct = texts.join(members.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
    bands = F.array(*(F.xxhash64(F.substring("text_fingerprint", 1 + 2 * at, 2 * BAND_PLACES), F.lit(at))
                      for at in range(0, PERMUTATIONS - BAND_PLACES + 1, BAND_PLACES)))
    buckets = add_fingerprints(distinct, ["text"]).select("doc_id", F.explode(bands).alias("bucket")).checkpoint()
    settled = []
    while not buckets.isEmpty():
        firsts = buckets.groupBy("bucket").agg(F.min("doc_id").alias("first_id"))
        met = buckets.join(firsts, "bucket").select("doc_id", "first_id").distinct().checkpoint()
        originals = met.groupBy("doc_id").agg(F.min("first_id").alias("first_id")).where("doc_id = first_id")
        pairs = met.where("doc_id <> first_id").join(originals.select("first_id"), "first_id", "left_semi")
        compared = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("first_id"), F.col("text").alias("other")), "first_id")
        copies = compared.where(overlap("text", "other") >= least).groupBy("doc_id").agg(F.min("first_id").alias("first_id"))
        settled.append(originals.unionByName(copies).checkpoint())
        buckets = buckets.join(settled[-1], "doc_id", "left_anti").checkpoint()
    if not settled:
        return members.select("doc_id", F.col("first_id").alias("original_id"))
    found = reduce(DataFrame.unionByName, settled).select(F.col("doc_id").alias("first_id"), F.col("first_id").alias("original_id"))
    return members.join(found, "first_id").select("doc_id", "original_id")
