"""Ranked search of whole texts by the words they share with a set of queries.

Scores follow BM25 in whole numbers, so every run and every cluster ranks
alike.  With N documents that hold a term, L terms in all of them, n terms in
one document, df documents with a term and tf places of it in the document:

* a term weighs ``w = floor(1000 * ln((2N + 2) / (2 df + 1)))``,
* a document's length counts ``m = 25 + (75 * n * N) div L``,
* each place of a term in the query adds
  ``w * ((1,000,000,000 * tf) div (1000 * tf + 8 * m))``.

A first pass over the texts counts N, L and df.  In the second, each task
indexes its texts in slices of bounded size and ranks every query on them in
two phases.  Short posting lists are summed term by term into accumulators.
These then act as one more posting list with a known bound beside the long
lists, which are read document by document: a document that stands only in
lists whose bounds together stay below the query's tenth best score so far is
never scored, and long lists are entered only where a candidate stands.  Each
task passes on its best documents, and Spark ranks these.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagspace.llm.text import SLICE_BYTES, text_slices

#: ASCII bytes other than digits and letters part terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A posting list is short if at most one in so many texts of a slice stands in it.
SHORT_LIST_SHARE = 16
#: Queries answered in one pass over the texts, which bounds the terms each task holds.
QUERIES_PER_PASS = 10_000
#: Stands for a missing doc_id while ranking; like a null, it sorts first.
NO_ID = np.iinfo(np.int64).min


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def postings(texts: list[bytes], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(term, text, occurrences) of all vocabulary terms by term then text, and every text's number of terms."""
    found = [terms(text) for text in texts]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    numbers = np.fromiter(map(vocabulary.get, chain.from_iterable(found), repeat(-1)), np.int64, int(lengths.sum()))
    known = numbers >= 0
    cells, occurrences = np.unique(
        numbers[known] * len(texts) + np.repeat(np.arange(len(texts)), lengths)[known], return_counts=True)
    return cells // max(1, len(texts)), cells % max(1, len(texts)), occurrences, lengths


def collection_statistics(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Texts that hold a term, their terms with repeats, and for each vocabulary term the texts that hold it."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column("text")):
                held, _, _, lengths = postings(part, vocabulary)
                totals[:size] += np.bincount(held, minlength=size)
                totals[size:] += np.count_nonzero(lengths), lengths.sum()
        counted = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(counted), pa.array(totals[counted])], names=["number", "n"])

    totals = np.zeros(size + 2, np.int64)
    for number, n in texts.mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n")).collect():
        totals[number] = n
    return int(totals[size]), int(totals[size + 1]), totals[:size]


class SliceIndex:
    """Posting lists over one slice of texts with the most each list can add per unit of weight."""

    def __init__(self, texts: list[bytes], vocabulary: dict[bytes, int], documents: int, all_terms: int):
        held, self.texts, occurrences, lengths = postings(texts, vocabulary)
        norms = 25 + (75 * lengths * documents) // max(1, all_terms)
        self.gains = (1_000_000_000 * occurrences) // (1000 * occurrences + 8 * norms[self.texts])
        self.size = len(texts)
        present, starts, sizes = np.unique(held, return_index=True, return_counts=True)
        self.lists = dict(zip(present.tolist(), zip(starts.tolist(), (starts + sizes).tolist(), strict=True), strict=True))
        self.bounds = dict(zip(present.tolist(), np.maximum.reduceat(self.gains, starts).tolist() if len(held) else [], strict=True))

    def search(self, query: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts that may score ``least`` or more for a query of (term, weight), with their scores."""
        scores = np.zeros(self.size, np.int64)
        long_lists = []
        for term, weight in query:
            if term in self.lists:
                start, end = self.lists[term]
                if (end - start) * SHORT_LIST_SHARE <= self.size:
                    scores[self.texts[start:end]] += weight * self.gains[start:end]
                else:
                    long_lists.append((weight * self.bounds[term], weight, start, end))
        # The accumulators are one more list; with the lists of the lowest bounds they may not matter alone.
        accumulated = int(scores.max(initial=0))
        long_lists.sort()
        reach = accumulated if accumulated < least else 0
        skipped = 0
        while skipped < len(long_lists) and reach + long_lists[skipped][0] < least:
            reach += long_lists[skipped][0]
            skipped += 1
        candidate = scores > 0 if accumulated >= least else np.zeros(self.size, bool)
        for _, weight, start, end in long_lists[skipped:]:
            scores[self.texts[start:end]] += weight * self.gains[start:end]
            candidate[self.texts[start:end]] = True
        found = np.flatnonzero(candidate)
        left = sum(bound for bound, *_ in long_lists[:skipped])
        for bound, weight, start, end in reversed(long_lists[:skipped]):
            found = found[scores[found] + left >= least]
            at = start + np.searchsorted(self.texts[start:end], found)
            hit = at < end
            hit[hit] = self.texts[at[hit]] == found[hit]
            scores[found[hit]] += weight * self.gains[at[hit]]
            left -= bound
        found = found[scores[found] >= max(1, least)]
        return found, scores[found]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def rank_texts(docs: DataFrame, queries: DataFrame, k: int = 10, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The ``k`` texts of ``docs`` that score highest for each text of ``queries``.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Returns
    item_id, rank (from 1), doc_id and score; equal scores rank by ascending
    doc_id, a null one first.  Texts that share no weighted term with a query
    are not returned, so null and empty texts never are, nor do null and empty
    queries find any.  Repeated documents are ranked each; a query that
    repeats with the same item_id is answered once.  Other columns are ignored.
    Texts are indexed in slices of about ``slice_bytes``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().toLocalIterator()
    answers = None
    while chunk := list(islice(asked, QUERIES_PER_PASS)):
        found = rank_chunk(docs, [(row["item_id"], (row["text"] or "").encode()) for row in chunk], k, slice_bytes)
        answers = found if answers is None else answers.unionByName(found)
    return answers if answers is not None else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def rank_chunk(docs: DataFrame, queries: list[tuple[int | None, bytes]], k: int, slice_bytes: int) -> DataFrame:
    spark = docs.sparkSession
    counted = [Counter(terms(text)) for _, text in queries]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*counted)))}
    documents, all_terms, holding = collection_statistics(docs.select("text"), vocabulary)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding]
    weighted = [[(vocabulary[term], times * weights[vocabulary[term]]) for term, times in query.items()] for query in counted]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        top = [(nothing, nothing)] * len(weighted)
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), int(NO_ID)).to_numpy(zero_copy_only=False)
            for start, texts in text_slices(batch.column("text"), slice_bytes):
                index = SliceIndex(texts, vocabulary, documents, all_terms)
                for number, query in enumerate(weighted):
                    kept, scores = top[number]
                    found, gained = index.search(query, int(scores[-1]) if len(scores) == k else 1)
                    if len(found):
                        top[number] = best(np.concatenate([kept, ids[start + found]]), np.concatenate([scores, gained]), k)
        sizes = [len(kept) for kept, _ in top]
        ids = np.concatenate([nothing, *(kept for kept, _ in top)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(top)), sizes)), pa.array(ids, mask=ids == NO_ID),
             pa.array(np.concatenate([nothing, *(scores for _, scores in top)]))], names=["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    ranked = docs.mapInArrow(search, "query long, doc_id long, score long") \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    items = spark.createDataFrame([(number, item) for number, (item, _) in enumerate(queries)], "query long, item_id long")
    return ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")
