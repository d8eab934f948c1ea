"""Tag correlation, redundancy groups, popularity, specificity and weights."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from fixtures import scores
from tagspace.operators import graph

CORRELATION_TABLE = {
    "p": [0.1, 0.2, 0.3, 0.4], "q": [0.2, 0.4, 0.6, 0.8], "r": [0.4, 0.3, 0.2, 0.1],
    "s": [0.5, 0.5, 0.5, 0.5], "u": [0.1, 0.3, 0.2, 0.4], "v": [0.3, 0.6, None, None],
}


def correlation_rows():
    return [(i + 1, tag, value) for tag, values in CORRELATION_TABLE.items()
            for i, value in enumerate(values) if value is not None]


def item_batches():
    by_item = {}
    for item, tag, value in correlation_rows():
        by_item.setdefault(item, []).append((tag, value))
    frame = pd.DataFrame({"tags": [[t for t, _ in sorted(v)] for v in by_item.values()],
                          "scores": [[x for _, x in sorted(v)] for v in by_item.values()]})
    return [frame.iloc[:2], frame.iloc[2:]]


def test_components_match_a_brute_force_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "h"), ("h", "c")]
    df = spark.createDataFrame(edges, "lhs_tag string, rhs_tag string")
    got = {r.tag: (r.keep_tag, r.group_size, r.proposed_suppress) for r in graph.redundant_tag_groups(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    want = {n: (min(ms), len(ms), n != min(ms)) for ms in members.values() for n in ms if len(ms) >= 2}
    assert got == want
