"""Similarity and critiques against a brute-force Python computation on
random vectors with many ties (scores on a coarse grid)."""

from __future__ import annotations

import math
import random

import pytest

from tagspace import schemas
from tagspace.operators import recommend as rec
from tagspace.operators import similarity as sim
from tagspace.operators import vectors as vec
from tagspace.operators.requests import valid_requests

TAGS = [f"t{i}" for i in range(12)]


def random_scores(seed: int, items: int = 40):
    rng = random.Random(seed)
    rows = []
    for item in range(items):
        for tag in rng.sample(TAGS, rng.randint(1, 8)):
            rows.append((item, tag, rng.choice([0.61, 0.7, 0.8, 0.9, 1.0])))
    return rows


def unit(vector):
    norm = math.sqrt(sum(v * v for v in vector.values()))
    return {t: v / norm for t, v in vector.items()}


def brute_force(rows, catalogued, seed_vectors, k):
    raw = {}
    for item, tag, score in rows:
        raw.setdefault(item, {})[tag] = score
    units = {item: unit(v) for item, v in raw.items()}
    answers = {}
    for key, (seed, vector) in seed_vectors.items():
        scored = []
        for item in catalogued:
            if item == seed or item not in units:
                continue
            shared = set(vector) & set(units[item])
            if shared:
                scored.append((round(100 * sum(vector[t] * units[item][t] for t in shared), 9), item))
        scored.sort(key=lambda x: (-x[0], x[1]))
        answers[key] = [item for _, item in scored[:k]]
    return answers, units, raw


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("grid", [None, (3, 4)])
def test_all_items_top_k_matches_brute_force(spark, seed, grid):
    rows = random_scores(seed)
    catalogued = [i for i in range(40) if i % 7 != 3]
    scores = spark.createDataFrame(rows, schemas.TAG_SCORES)
    cat = spark.createDataFrame([(i, f"item {i}", i, None) for i in catalogued], schemas.CATALOGUE)
    v = vec.truncated_unit_vectors(vec.clean_scores(scores))
    got = sim.all_items_top_k(v, cat, 5, grid).collect()
    _, units, _ = brute_force(rows, catalogued, {}, 5)
    want, _, _ = brute_force(rows, catalogued, {s: (s, units[s]) for s in units}, 5)
    per_seed = {}
    for r in sorted(got, key=lambda r: r.similarity_rank):
        per_seed.setdefault(r.seed_id, []).append(r.item_id)
    assert per_seed == {s: items for s, items in want.items() if items}


def test_critiqued_batch_matches_brute_force(spark):
    rows = random_scores(7)
    catalogued = list(range(40))
    rng = random.Random(11)
    requests, seed_vectors = [], {}
    _, units, raw = brute_force(rows, catalogued, {}, 5)
    for n in range(30):
        seed = rng.randrange(45)
        boost = rng.sample(TAGS, rng.randint(0, 2))
        drop = rng.sample(TAGS, rng.randint(0, 2))
        requests.append((n, 1, seed, boost, drop, 5, None))
        base = dict(raw.get(seed, {}))
        if boost or drop:
            for t in list(base):
                if t in boost:
                    base[t] = 1.0
                elif t in drop:
                    base[t] = -1.0
            for t in boost:
                base[t] = 1.0
            seed_vectors[n] = (seed, unit(base) if base else {})
        else:
            seed_vectors[n] = (seed, units.get(seed, {}))
    want, _, _ = brute_force(rows, catalogued, seed_vectors, 5)
    scores = spark.createDataFrame(rows, schemas.TAG_SCORES)
    cat = spark.createDataFrame([(i, f"item {i}", i, None) for i in catalogued], schemas.CATALOGUE)
    v = vec.truncated_unit_vectors(vec.clean_scores(scores))
    reqs = valid_requests(spark.createDataFrame(requests, schemas.REQUESTS))
    got = rec.recommend(v, cat, reqs).collect()
    per_request = {n: [] for n in range(30)}
    for r in sorted(got, key=lambda r: r.similarity_rank):
        per_request[r.request_id].append(r.item_id)
    assert per_request == want
