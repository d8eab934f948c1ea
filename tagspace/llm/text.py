"""Byte-level word helpers shared by the operators that read texts inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive runs of a text column as UTF-8 bytes, each about ``limit`` bytes.

    Bounds what one step holds in memory however long the texts of a batch
    are.  Yields (index of the first row, texts); a null text is empty.
    """
    column = column.cast(pa.large_binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, [text or b"" for text in column[start:end].to_pylist()]
        start = end


def lower_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased, other letters untouched."""
    return text.lower().split()


def hash_words(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words per text."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.empty(int(counts.sum()), object)
    flat[:] = list(chain.from_iterable(words))
    return pd.util.hash_array(flat, categorize=False), counts


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finalising hash of 64-bit values (the splitmix64 constants)."""
    values = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
