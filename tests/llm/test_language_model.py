"""The n-gram model against counts kept in plain dictionaries, over small texts that the test makes up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barkeep.llm.language_model import LEAST_CONTEXT, packed, score_texts, unpacked
from barkeep.llm.trie import Level, Monotone, probability

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PRIORS = (3.0, 2.0)


@pytest.mark.parametrize("size, top", [(0, 1), (1, 2**63), (900, 1000), (5000, 2**20), (5000, 2**62)])
def test_rising_numbers_are_found(size, top):
    rng = np.random.default_rng(size)
    values = np.unique(rng.integers(0, top, size).astype(np.uint64))
    places = {int(value): place for place, value in enumerate(values)}
    wanted = np.concatenate([values, rng.integers(0, top, 300).astype(np.uint64), np.array([0, 2**64 - 1], np.uint64)])
    assert Monotone(values).find(wanted).tolist() == [places.get(int(value), -1) for value in wanted]


def test_successors_are_found_after_their_context():
    level = Level(np.array([4, 4, 9], np.uint64), np.array([1, 7, 1]), np.array([0.5, 0.25, 1e-9]))
    places = level.contexts.find(np.array([4, 4, 9, 9, 5], np.uint64))
    found = probability(level.find(places, np.array([7, 2, 1, 7, 1])))
    assert found == pytest.approx([0.25, 0, 1e-9, 0, 0], rel=1e-3)


def test_packing_round_trip():
    values = np.array([0, 1, 2**40], np.uint64)
    assert unpacked(packed(values), np.uint64).tolist() == values.tolist()
    assert not len(unpacked(packed(values[:0]), np.uint64))


def plain_scores(texts):
    """(n_tokens, n_known, base, score) of each text."""
    tokens = [[b"", *WORD.findall((text or "").encode().lower()), b""] for _, _, text in texts]
    grams = Counter(
        tuple(row[i - n : i + 1]) for (_, learned, _), row in zip(texts, tokens) if learned
        for i in range(1, len(row)) for n in range(min(3, i + 1))
    )
    total, distinct = sum(n for g, n in grams.items() if len(g) == 1), sum(len(g) == 1 for g in grams)
    out = []
    for row in tokens:
        base = score = known = 0
        for i in range(1, len(row)):
            count = grams[row[i],]
            chance = (count + 1) / (total + distinct + 1)
            base, known = base + math.log10(chance), known + (count > 0)
            for n in range(1, min(2, i) + 1):
                before = grams[tuple(row[i - n : i])]
                if before < LEAST_CONTEXT:
                    break
                prior = PRIORS[n - 1]
                chance = (grams[tuple(row[i - n : i + 1])] + prior * chance) / (before + prior)
            score += math.log10(chance)
        out.append((len(row) - 1, known, base, score))
    return total, out


@pytest.mark.parametrize("limits", [{}, {"chunk_words": 7, "shard_grams": 20}])
def test_scores_equal_plain_counts(spark, limits):
    rng = random.Random(5)
    words = ["the", "The", "a", "of", "réd", "cat", "dog", "\x1csat", "on"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    made += [None, "", " \n\t ", "  never seen  ", "the cat " * 100, made[0], "x" * 50_000]
    texts = [(i if i % 9 else None, i % 5 != 2, text) for i, text in enumerate(made)]
    docs = spark.createDataFrame(texts, "doc_id long, learn boolean, text string").withColumns(
        {name: F.lit("other") for name in ("key", "row", "learned", "chunk", "word", "total")}
    )
    total, expected = plain_scores(texts)
    rows = score_texts(docs, F.col("learn"), PRIORS, **limits).collect()
    got = sorted((r.doc_id or -1, r.learned, r.n_tokens, r.n_known, round(r.base_score, 6), r.score) for r in rows)
    want = sorted((i or -1, learned, n, k, round(b, 6), s) for (i, learned, _), (n, k, b, s) in zip(texts, expected))
    assert {r.train_tokens for r in rows} == {total}
    assert [row[:5] for row in got] == [row[:5] for row in want]
    assert [row[5] for row in got] == pytest.approx([row[5] for row in want], rel=1e-3)


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = score_texts(docs, F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
    assert score_texts(docs.where("doc_id > 1"), F.lit(True)).count() == 0
