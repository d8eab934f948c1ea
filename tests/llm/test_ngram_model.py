"""The language model against plain dictionaries of counts, on texts made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagspace.llm import ngram_model

END = None


def tokens_of(text):
    return [*(text or "").lower().split(), END]


def expected_scores(texts, training):
    """n_known, base_score and score of each text, from exact counts rounded as the filter rounds them."""
    learned = [tokens_of(texts[at]) for at in training]
    words = Counter(word for text in learned for word in text)
    pairs = Counter(pair for text in learned for pair in zip([END, *text], text))
    total = words.total() + 0.1 * (len(words) + 1)
    rows = []
    for text in map(tokens_of, texts):
        models = [sum(math.log10((words[word] + 0.1) / total) for word in text)]
        for prior in ngram_model.PRIORS:
            score = 0.0
            for before, word in zip([END, *text], text):
                n = pairs[before, word]
                double = 2 ** (n.bit_length() - 1) if n else 0
                score += math.log10((double + prior * (words[word] + 0.1) / total) / (words[before] + prior))
            models.append(score)
        rows.append((sum(word in words for word in text), models[0], math.log10(sum(10 ** score for score in models) / len(models))))
    return rows


def score(spark, texts, training, **limits):
    docs = spark.createDataFrame([(at, text, 1) for at, text in enumerate(texts)], "doc_id long, text string, row int")
    rows = ngram_model.score_texts(docs, F.col("doc_id").isin(training), bits_per_token=100_000, **limits).orderBy("doc_id").collect()
    return [(row["n_known"], row["base_score"], row["score"]) for row in rows]


@pytest.mark.parametrize("max_bits", [1 << 30, 1])
def test_scores_match_counts_in_dictionaries(spark, max_bits):
    """Both for a filter that workers hold and for one that the look-ups are sent to."""
    chooser = random.Random(3)
    texts = [None, "", " \t", *(" ".join(f"W{min(chooser.randrange(40), chooser.randrange(40))}" for _ in range(30)) for _ in range(40)), "new words"]
    training = list(range(0, 40, 2))
    found, expected = score(spark, texts, training, max_bits=max_bits), expected_scores(texts, training)
    assert len(found) == len(expected)
    for row, wanted in zip(found, expected, strict=True):
        assert row == pytest.approx(wanted, abs=1e-6)


def test_rare_words_outside_the_table(spark):
    """With no table at all, words are found by a join and rounded in the bigram models only."""
    texts = ["a b c a b", "a b", "b c d"]
    exact = score(spark, texts, [0, 1])
    joined = score(spark, texts, [0, 1], table_words=1)
    assert [row[:2] for row in joined] == [pytest.approx(row[:2]) for row in exact]
    assert all(rough[2] <= row[2] + 1e-9 for rough, row in zip(joined, exact, strict=True))


def test_held_out_text_with_known_phrases_scores_above_its_words(spark):
    chooser = random.Random(4)
    phrases = [" ".join(f"w{chooser.randrange(200)}" for _ in range(6)) for _ in range(20)]
    texts = [" ".join(chooser.choices(phrases, k=8)) for _ in range(60)]
    shuffled = texts[0].split()
    chooser.shuffle(shuffled)
    *_, known, mixed = score(spark, [*texts[1:], texts[0], " ".join(shuffled)], list(range(50)))
    assert known[1] == pytest.approx(mixed[1])
    assert known[2] > known[1] + 20
    assert known[2] > mixed[2] + 20
