"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document's set is its distinct runs of ``shingle_words`` lower-cased words.
Each set gets a sketch whose coordinates are filled in turns: in an early turn
every shingle falls into one hashed bin, in a late turn all shingles compete
for one given bin, so that no bin stays empty and two sketches agree in a
coordinate as often as the sets overlap, with concentrated error.  Bands of
coordinates propose pairs; every link is confirmed on the full sets.

Copies collapse to one class first.  Within a band's bucket, members are
compared with the bucket's smallest document, then only with members that no
chain of confirmed links has reached yet, and of these only with those whose
sketches look alike, on short hashes of all their shingles.  So a large group of near copies costs about one
comparison per member and still loses no link that could join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspace.llm.joins import sized
from tagspace.llm.text import hash_words, lower_words, mix, text_slices
from tagspace.session import checkpoint_dir

EMPTY = np.uint64(2**64 - 1)
#: Texts compared with one leader in one group of a task.
GROUP_ROWS = 64
#: Standard errors by which a sketch may understate the overlap of a pair that is still confirmed on full sets.
SKETCH_ERRORS = 4.0


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and their number per text.

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words, counts = hash_words([lower_words(text) for text in texts])
    ends = np.cumsum(counts)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled += mix(words[k:k + len(rolled)], k)
    sets = []
    for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(rolled[start:end - size + 1]))
        elif end > start:
            short = sum(mix(words[start + k:start + k + 1], k) for k in range(end - start))
            sets.append(mix(short, size + end - start))
        else:
            sets.append(words[:0])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else words[:0], sizes


def fill_sketches(shingles: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """One sketch of ``bins`` coordinates per set; rows of empty sets stay EMPTY."""
    sketch = np.full(len(sizes) * bins, EMPTY)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for turn in range(2 * bins):
        if not len(owner):
            break
        hashed = mix(shingles, turn + 101)
        slot = owner * bins + ((hashed % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins)
        open_slots = sketch[slot] == EMPTY
        np.minimum.at(sketch, slot[open_slots], hashed[open_slots] >> np.uint64(1))
        unfilled = (sketch.reshape(-1, bins) == EMPTY).any(axis=1)[owner]
        shingles, owner = shingles[unfilled], owner[unfilled]
    return sketch.reshape(-1, bins)


def document_sketches(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set, its band keys and its sketch at a byte per coordinate."""
    width = bands * rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                shingles, sizes = shingle_sets(texts, shingle_words)
                ends = np.cumsum(sizes)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles, seed))]) for seed in (1, 2)]
                prints = [(total[ends] - total[ends - sizes]).view(np.int64) for total in sums]
                filled = fill_sketches(shingles, sizes, width).reshape(len(texts), bands, rows)
                keys = np.zeros((len(texts), bands), np.uint64)
                for k in range(rows):
                    keys += mix(filled[:, :, k], k)
                keys = mix(keys + np.arange(bands, dtype=np.uint64), 7).view(np.int64)
                tails = pa.py_buffer((filled & np.uint64(255)).astype(np.uint8).tobytes())
                starts = np.arange(len(texts) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[start:start + len(texts)],
                    pa.array(sizes), pa.array(prints[0]), pa.array(prints[1]),
                    pa.ListArray.from_arrays(pa.array(starts * bands), pa.array(keys.ravel())),
                    pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(starts * width), tails]),
                ], names=["doc_id", "n_shingles", "print_a", "print_b", "keys", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>, sketch binary")


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap by ``percent`` % of their union.

    Each text travels once per document it is compared with; the many
    partners of one document are spread over groups of about GROUP_ROWS.
    """
    partners = pairs.groupBy("a").agg(F.count("*").alias("n"))
    dealt = pairs.join(partners, "a").select(
        "a", "b", F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / GROUP_ROWS)).alias("part"))
    wanted = dealt.union(dealt.select("a", F.col("a").alias("b"), "part").distinct())
    texts = docs.select(F.col("doc_id").cast("long").alias("b"), F.col("text").cast("string"))
    needed = texts.join(sized(wanted), "b").select("a", "b", "part", "text")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        leader, ids = int(group["a"].iloc[0]), group["b"].to_numpy()
        shingles, sizes = shingle_sets([(text or "").encode() for text in group["text"]], shingle_words)
        ends = np.cumsum(sizes)
        at = int(np.flatnonzero(ids == leader)[0])
        first = shingles[ends[at] - sizes[at]:ends[at]]
        hits = first[np.minimum(np.searchsorted(first, shingles), len(first) - 1)] == shingles
        hits = np.concatenate([[0], np.cumsum(hits)])
        shared = hits[ends] - hits[ends - sizes]
        linked = (ids != leader) & (100 * shared >= percent * (len(first) + sizes - shared))
        return pd.DataFrame({"a": leader, "b": ids[linked]}, dtype="int64")

    return needed.groupBy("a", "part").applyInPandas(compare, "a long, b long")


def shingle_marks(ids: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """id and marks: the upper halves of all its shingle hashes, in order, for the documents ``ids``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                found, sizes = shingle_sets(texts, shingle_words)
                upper = (found >> np.uint64(32)).astype(np.uint32)
                ends = np.cumsum(sizes)
                marks = [upper[end - size:end].tobytes() for end, size in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[start:start + len(texts)], pa.array(marks, pa.binary())], names=["id", "marks"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).join(
        sized(ids.select("id").distinct()), "id")
    return texts.select("id", "text").mapInArrow(mark, "id long, marks binary").dropDuplicates(["id"])


def alike(apart: DataFrame, pages: DataFrame, least: float, percent: int) -> DataFrame:
    """Pairs (a, b) of different labels in one bucket that overlap by ``percent`` % going by their marks.

    Marks that collide can only add to an overlap, so no linked pair is left
    out.  Pairs whose sketches agree in less than a share ``least`` of
    coordinates aren't compared.

    The members of a bucket lie in pages of about GROUP_ROWS sketches, so that
    a bucket of any size is read in bounded pieces by any number of tasks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, ...]] = []
            for row in batch.to_pylist():
                sketch, own = np.frombuffer(row["sketch"], np.uint8), np.frombuffer(row["marks"], np.uint32)
                others = [x for x in row["page"] if x["label"] != row["label"]]
                if not others:
                    continue
                sketches = np.frombuffer(b"".join(x["sketch"] for x in others), np.uint8).reshape(-1, len(sketch))
                near = [others[at] for at in np.flatnonzero((sketches == sketch).mean(axis=1) >= least)]
                if not near:
                    continue
                marks = np.frombuffer(b"".join(x["marks"] for x in near), np.uint32)
                sizes = np.array([len(x["marks"]) // 4 for x in near])
                hits = own[np.minimum(np.searchsorted(own, marks), len(own) - 1)] == marks
                shared = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes) - sizes)
                linked = 100 * shared >= percent * (len(own) + sizes - shared)
                found += [tuple(sorted((row["id"], near[at]["id"]))) for at in np.flatnonzero(linked)]
            low, high = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(low, pa.int64()), pa.array(high, pa.int64())], names=["a", "b"])

    return apart.join(pages, "key").select("id", "label", "sketch", "marks", "page").mapInArrow(compare, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """id and label of every linked document; the label is the smallest id that links reach.

    Labels spread to neighbours and then jump to their label's own label, so
    the number of passes grows with the logarithm of a chain's length.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select(
        "id", F.least("id", "near").alias("label")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("label").alias("near"))
        spread = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        parents = labels.select(F.col("id").alias("label"), F.col("label").alias("up"))
        jumped = spread.join(parents, "label", "left").select(
            "id", "old", F.least("label", "up").alias("label")).checkpoint()
        labels = jumped.select("id", "label")
        if jumped.filter("label <> old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    bands: int = 40, rows: int = 6) -> DataFrame:
    """Connected groups of documents whose shingle sets overlap by ``percent`` % or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, its own included) and kept (doc_id = component_id), one row per
    input row.  Documents without words (null, empty, white space only) are
    linked with nothing, rows without a doc_id too: their component_id is null
    and they are kept.  Rows that repeat a doc_id are one document.  Extra
    columns are ignored.  With the default bands a pair at 80 % overlap is
    missed with a probability of 5 in a million, a closer pair more rarely.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sketches = document_sketches(docs, shingle_words, bands, rows).checkpoint()
    prints = ["n_shingles", "print_a", "print_b"]
    usable = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy(*prints).agg(
        F.min("doc_id").alias("id"), F.min_by("keys", "doc_id").alias("keys"),
        F.min_by("sketch", "doc_id").alias("sketch"), F.count("*").alias("copies"))
    classes = classes.checkpoint()

    entries = classes.select("id", F.explode("keys").alias("key"))
    # Bands often put the same documents together; one bucket of each such set is enough.
    shared = entries.groupBy("key").agg(
        F.min("id").alias("leader"), F.max("id").alias("last"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("id")).alias("members")).filter("last > leader").groupBy(
        "leader", "last", "n", "members").agg(F.min("key").alias("key"))
    members = entries.join(shared.select("key", "leader"), "key").checkpoint()
    followers = members.filter("id > leader")

    def labelled(frame: DataFrame, labels: DataFrame | None, column: str, name: str) -> DataFrame:
        if labels is None:
            return frame.withColumn(name, F.col(column))
        known = labels.select(F.col("id").alias(column), F.col("label").alias("known"))
        return frame.join(known, column, "left").withColumn(name, F.coalesce("known", column)).drop("known")

    first = followers.groupBy(F.col("id").alias("b")).agg(F.min("leader").alias("a")).select("a", "b").checkpoint()
    links = confirmed(first, docs, shingle_words, percent).checkpoint()
    labels = components(links)

    stars = followers.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    second = labelled(labelled(stars, labels, "a", "of_a"), labels, "b", "of_b").filter("of_a <> of_b")
    second = second.select("a", "b").join(first, ["a", "b"], "left_anti").checkpoint()
    links = links.union(confirmed(second, docs, shingle_words, percent)).checkpoint()
    labels = components(links)

    marked = labelled(members, labels, "id", "label").checkpoint()
    sizes = marked.groupBy("key", "label").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(F.max_by("label", "n").alias("main"), F.sum("n").alias("n"),
                                     F.count("*").alias("labels")).filter("labels > 1")
    mixed = marked.join(mixed, "key").checkpoint()
    traits = classes.select("id", "sketch").join(shingle_marks(mixed, docs, shingle_words), "id")
    mixed = mixed.join(traits, "id").checkpoint()
    pages = mixed.groupBy("key", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / GROUP_ROWS)).alias("part")).agg(
        F.collect_list(F.struct("id", "label", "sketch", "marks")).alias("page")).drop("part")
    apart = mixed.filter("label <> main").select("key", "id", "label", "sketch", "marks")
    share = percent / 100
    rest = alike(apart, pages, share - SKETCH_ERRORS * (share * (1 - share) / (bands * rows)) ** 0.5, percent)
    rest = rest.join(first.union(second), ["a", "b"], "left_anti").checkpoint()

    links = links.union(confirmed(rest, docs, shingle_words, percent)).checkpoint()
    labels = components(links)

    groups = labelled(classes.drop("keys", "sketch"), labels, "id", "component_id").filter(
        "copies > 1 or component_id <> id").select(*prints, "component_id")
    found = sketches.drop("keys", "sketch").join(groups, prints, "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).select(
        "*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
