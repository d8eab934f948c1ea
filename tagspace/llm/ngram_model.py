"""Log probabilities of texts under a bigram model kept in a log-frequency Bloom filter.

Training counts of bigrams are quantised to powers of two; a bigram of level q
puts its levels 1 to q into the filter.  Workers read a count back by probing
level after level until one is missing.  A bigram's probability mixes its
share of its history with the unigram probability; the latter weighs as much
as a number of further counts.  Quantised counts are rounded down above the
fraction line and up below it, so the probabilities of all words after a
history don't exceed 1, but for words that the filter holds by mistake.  How
much a corpus repeats its phrases differs from text to text, so a text's
probability is the mean over several such weights and the plain unigram model.

The filter has a fixed number of bits per training token, parted into segments
of equal size that one task each fills.  Up to ``max_bits`` are sent to every
worker.  A larger filter stays where it is: the texts' distinct look-ups are
shuffled to its segments once and come back as a byte each, so work grows with
the texts at any size.  Scores are the same either way.

Unigram counts are exact.  Words above a share of all tokens fit a table of
bounded size that every worker holds; all others are looked up by a join, in
which no word can be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspace.llm.text import hash_words, lower_words, mix, text_slices
from tagspace.session import checkpoint_dir, shuffle_partitions

END = b"\n"  # no word holds white space
PROBES = 6
SEGMENT_BITS = 1 << 23
#: Tokens and bigrams that a task sums before it passes counts on.
SUMMED_TOKENS = 8_000_000
#: Text that a task splits into words at once, and counts that it passes on at once.
SPLIT_BYTES = 2 << 20
PASSED_COUNTS = 1 << 17
#: Segments that one task reads when the look-ups come to the filter, and text whose look-ups travel together.
SEGMENTS_TOGETHER = 8
PACKED_BYTES = 8 << 20
#: Counts that the unigram probability weighs in a bigram's; texts follow each with equal prior belief.
PRIORS = (8.0, 128.0, 2048.0)


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words and its end token, and the number of tokens per text."""
    return hash_words([[*lower_words(text), END] for text in texts])


def bigram_hashes(tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each token with the one before it, and the histories' hashes; a text starts after an end."""
    history = np.roll(tokens, 1)
    history[np.cumsum(counts) - counts] = token_hashes([b""])[0][0]
    return mix(history, 3) + mix(tokens, 4), history


def counted(docs: DataFrame, bigrams: bool = False) -> DataFrame:
    """Training counts (key, n) of tokens or bigrams, summed over millions of them within a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, texts in text_slices(batch.column("text"), SPLIT_BYTES):
                tokens, counts = token_hashes(texts)
                held.append(bigram_hashes(tokens, counts)[0] if bigrams else tokens)
                if sum(map(len, held)) >= SUMMED_TOKENS:
                    yield from summed(held)
                    held = []
        if held:
            yield from summed(held)

    def summed(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        for start in range(0, len(keys), PASSED_COUNTS):
            end = start + PASSED_COUNTS
            yield pa.RecordBatch.from_arrays([pa.array(keys[start:end].view(np.int64)), pa.array(n[start:end])], names=["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long")


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    return (keys >> np.uint64(32)) % np.uint64(segments)


def positions(keys: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """Bits of a key's level inside its segment, one probe after another."""
    for probe in range(PROBES):
        yield mix(keys, 16 * level + probe + 11) % np.uint64(bits)


def fill_filter(entries: DataFrame, segments: int, tasks: int) -> DataFrame:
    """segment and bits of the filter's segments that hold anything, each filled from its counts by one task."""

    def fill(group: pa.Table) -> pa.Table:
        keys, at = np.unique(group.column("key").to_numpy().view(np.uint64), return_inverse=True)
        counts = np.bincount(at, group.column("n").to_numpy())
        bits = np.zeros(SEGMENT_BITS, bool)
        level = 1
        while len(keys := keys[counts >= 2 ** (level - 1)]):
            counts = counts[counts >= 2 ** (level - 1)]
            for position in positions(keys, level, SEGMENT_BITS):
                bits[position] = True
            level += 1
        return pa.table({"segment": group.column("segment")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    segment = (F.shiftrightunsigned("key", 32) % segments).cast("int")
    dealt = entries.withColumn("segment", segment).repartitionById(tasks, F.col("segment"))
    return dealt.groupBy("segment").applyInArrow(fill, "segment int, bits binary").checkpoint()


class CountFilter:
    """Reads levels of quantised counts back by membership probes, from the filter's segments ``first`` to ``end``."""

    def __init__(self, filled: dict[int, bytes], first: int, end: int, segments: int):
        self.bits = b"".join(filled.get(segment, bytes(SEGMENT_BITS // 8)) for segment in range(first, end))
        self.first, self.segments = first, segments

    def levels(self, keys: np.ndarray) -> np.ndarray:
        bits = np.frombuffer(self.bits, np.uint8)
        base = (segment_of(keys, self.segments) - np.uint64(self.first)) * np.uint64(SEGMENT_BITS)
        found, left, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 1
        while len(left):
            held = np.ones(len(left), bool)
            for position in positions(keys[left], level, SEGMENT_BITS):
                at = base[left] + position
                held &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left = left[held]
            found[left] = level
            level += 1
        return found


class Lookups:
    """Tokens of some texts with the exact counts of frequent words, and the keys to look up in the filter.

    ``keys`` are those of each text in turn: its bigrams, and its words that aren't in the table.
    """

    def __init__(self, texts: list[bytes], table: np.ndarray, table_counts: np.ndarray):
        self.tokens, self.counts = token_hashes(texts)
        self.starts = np.cumsum(self.counts) - self.counts
        words = self.tokens.view(np.int64)
        at = np.minimum(np.searchsorted(table, words), max(0, len(table) - 1))
        self.known = table[at] == words if len(table) else np.zeros(len(words), bool)
        self.exact = np.where(self.known, table_counts[at] if len(table) else 0, 0)
        both = np.stack([bigram_hashes(self.tokens, self.counts)[0], self.tokens], axis=1)
        self.wanted = np.stack([np.ones(len(words), bool), ~self.known], axis=1)
        self.keys = both[self.wanted]
        self.owners = np.repeat(np.repeat(np.arange(len(texts)), self.counts), self.wanted.sum(axis=1))

    def log_probabilities(self, levels: np.ndarray, total: float) -> np.ndarray:
        """Each text's log10 probability for every one of ``PRIORS``, from the levels of ``keys``.

        A level q holds counts from 2 ** (q - 1) up to 2 ** q - 1.
        """
        found = np.zeros(self.wanted.shape)
        found[self.wanted] = levels
        least = np.floor(2.0 ** (found - 1))
        single = np.where(self.known, self.exact, least[:, 1])
        most = np.where(self.known, self.exact, 2.0 ** found[:, 1] - 1)
        before = np.roll(most, 1)
        before[self.starts] = most[self.starts + self.counts - 1]
        double = np.minimum(least[:, 0], np.minimum(before, most))
        alone = (single + 0.1) / total
        return np.stack([np.add.reduceat(np.log10((double + prior * alone) / (before + prior)), self.starts) for prior in PRIORS], axis=1)


class Parcels:
    """The distinct keys of some look-ups, parted by the group of segments that holds them."""

    def __init__(self, keys: np.ndarray, segments: int):
        distinct, self.at = np.unique(keys, return_inverse=True)
        groups = segment_of(distinct, segments) // np.uint64(SEGMENTS_TOGETHER)
        self.order = np.argsort(groups, kind="stable")
        self.keys = distinct[self.order]
        self.groups, self.starts = np.unique(groups[self.order], return_index=True)

    def unpack(self, levels: bytes) -> np.ndarray:
        """Levels of all look-ups from those of the distinct keys, in the order of groups."""
        found = np.empty(len(self.keys), np.uint8)
        found[self.order] = np.frombuffer(levels, np.uint8)
        return found[self.at]


def packed_texts(rows: DataFrame) -> DataFrame:
    """parcel, doc_ids and texts: rows packed together up to ``PACKED_BYTES``, or one longer text alone."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text"), PACKED_BYTES):
                ids = batch.column("doc_id")[start:start + len(texts)].to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.binary()))],
                                                 names=["doc_ids", "texts"])

    packed = rows.select("doc_id", "text").mapInArrow(pack, "doc_ids array<long>, texts array<binary>")
    return packed.withColumn("parcel", F.monotonically_increasing_id()).checkpoint()


def looked_up(packed: DataFrame, filled: DataFrame, segments: int, table: Broadcast) -> DataFrame:
    """The packed texts with ``levels``, what the filter's segments hold of each parcel's distinct keys."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parcel, texts in zip(batch.column("parcel"), batch.column("texts"), strict=True):
                sent = Parcels(Lookups(texts.as_py(), *table.value).keys, segments)
                keys = [part.tobytes() for part in np.split(sent.keys, sent.starts[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([parcel.as_py()] * len(keys), pa.int64()), pa.array(sent.groups.astype(np.int32)), pa.array(keys, pa.binary()),
                ], names=["parcel", "part", "keys"])

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        levels = []
        if len(asked):
            first = asked.column("part")[0].as_py() * SEGMENTS_TOGETHER
            bits = dict(zip(held.column("segment").to_pylist(), held.column("bits").to_pylist(), strict=True))
            stored = CountFilter(bits, first, min(segments, first + SEGMENTS_TOGETHER), segments)
            levels = [stored.levels(np.frombuffer(keys.as_py(), np.uint64)).tobytes() for keys in asked.column("keys")]
        return pa.table({"parcel": asked.column("parcel"), "part": asked.column("part"), "levels": pa.array(levels, pa.binary())})

    asked = packed.select("parcel", "texts").mapInArrow(ask, "parcel long, part int, keys binary")
    held = filled.withColumn("part", F.floor(F.col("segment") / SEGMENTS_TOGETHER).cast("int"))
    answers = asked.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(answer, "parcel long, part int, levels binary")
    in_order = F.array_sort(F.collect_list(F.struct("part", "levels")))["levels"]
    return packed.join(answers.groupBy("parcel").agg(in_order.alias("levels")), "parcel")


def score_texts(docs: DataFrame, training: Column, table_words: int = 1 << 21, bits_per_token: int = 6,
                max_bits: int = 1 << 30) -> DataFrame:
    """Bigram and unigram log10 probabilities of every row's whole text.

    Words are lower-cased (A-Z) runs of non-space bytes; each text closes with
    an end token.  The model learns from the rows where ``training`` is true.
    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (exact unigram model with 0.1 added to each count) and score
    (the mean of the bigram models' probabilities and the unigram model's).

    Null and empty texts are one end token.  Repeated rows each keep a row;
    extra columns are ignored; with nothing to learn from every token has
    probability 1 in the unigram model.  ``table_words`` bounds the table of
    frequent words, ``max_bits`` the filter that is sent to every worker; the
    look-ups are sent to a larger one.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    learned = rows.filter("training")
    words = counted(learned).groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    in_table = F.col("n") > tokens // table_words
    frequent = words.filter(in_table).toPandas().sort_values("key")
    table = spark.sparkContext.broadcast((frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)))
    total = tokens + 0.1 * (distinct + 1)

    segments = max(1, -(-tokens * bits_per_token // SEGMENT_BITS))
    small = segments * SEGMENT_BITS <= max(max_bits, SEGMENT_BITS)
    filled = fill_filter(counted(learned, bigrams=True).unionByName(words.filter(~in_table)), segments,
                         max(segments if small else -(-segments // SEGMENTS_TOGETHER), shuffle_partitions(spark)))

    def scores(ids: pa.Array, asked: Lookups, levels: np.ndarray) -> pa.RecordBatch:
        rare = ~asked.known
        offsets = np.concatenate([[0], np.add.reduceat(rare.astype(np.int64), asked.starts).cumsum()]).astype(np.int32)
        bigram = asked.log_probabilities(levels, total)
        return pa.RecordBatch.from_arrays([
            ids, pa.array(asked.counts), pa.array(np.add.reduceat(asked.known.astype(np.int64), asked.starts)),
            pa.array(np.add.reduceat(np.log10((asked.exact + 0.1) / total), asked.starts)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(bigram) + 1, dtype=np.int32) * len(PRIORS)), pa.array(bigram.ravel())),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(asked.tokens.view(np.int64)[rare])),
        ], names=["doc_id", "n_tokens", "n_known", "base_score", "scores", "rare"])

    def score_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text"), SPLIT_BYTES):
                asked = Lookups(texts, *table.value)
                yield scores(batch.column("doc_id")[start:start + len(texts)], asked, stored.value.levels(asked.keys))

    def score_answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, levels in zip(*map(batch.column, ("doc_ids", "texts", "levels")), strict=True):
                asked = Lookups(texts.as_py(), *table.value)
                yield scores(ids.values, asked, Parcels(asked.keys, segments).unpack(b"".join(levels.as_py())))

    schema = "doc_id long, n_tokens long, n_known long, base_score double, scores array<double>, rare array<long>"
    if small:
        held = {row["segment"]: bytes(row["bits"]) for row in filled.toLocalIterator()}
        stored = spark.sparkContext.broadcast(CountFilter(held, 0, segments, segments))
        scored = rows.select("doc_id", "text").mapInArrow(score_here, schema)
    else:
        answered = looked_up(packed_texts(rows), filled, segments, table)
        scored = answered.select("doc_ids", "texts", "levels").mapInArrow(score_answered, schema)
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    found = scored.select("row", F.explode("rare").alias("key")).join(words, "key").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10((F.col("n") + 0.1) / 0.1)).alias("rare_score"))
    base = F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))
    models = F.array_append("scores", F.col("base"))
    top = F.array_max(models)
    mean = F.aggregate(models, F.lit(0.0), lambda so_far, one: so_far + F.pow(F.lit(10.0), one - top)) / (len(PRIORS) + 1)
    return scored.drop("rare").join(found, "row", "left").withColumn("base", base).select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), (top + F.log10(mean)).alias("score"))
