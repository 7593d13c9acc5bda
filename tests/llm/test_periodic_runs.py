"""Periodic runs against a brute-force search; all texts are made up for the tests."""

import random

import numpy as np
import pytest

from loglens.llm import periodic_runs

SCHEMA = "doc_id long, text string"


def brute_force(words, least=12):
    """Every maximal stretch with its smallest period, by trying all of them."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def without_repetitions(words, runs):
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def made_up_texts(seed):
    """Few different words, so that runs of all kinds overlap and nest."""
    draw = random.Random(seed)
    texts = []
    for _ in range(60):
        words = [draw.choice("abcd") for _ in range(draw.randint(0, 40))]
        for _ in range(draw.randint(0, 4)):
            piece = words[:draw.randint(0, 9)] or ["x"]
            at = draw.randint(0, len(words))
            words[at:at] = piece * draw.randint(1, 9)
        texts.append(words)
    return texts + [texts[0], ["a"] * 500, [], list("ab") * 30 + ["a"]]


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_brute_force(spark, table, seed):
    texts = made_up_texts(seed)
    found = periodic_runs.find_runs(table([(i, " \t".join(t)) for i, t in enumerate(texts)], SCHEMA)).collect()
    for row in found:
        want = brute_force(texts[row.doc_id])
        assert [tuple(run) for run in row.runs] == want
        assert row.text == without_repetitions(texts[row.doc_id], want)
    assert len(found) == len(texts)


def test_common_words_equal_direct_comparison():
    draw = np.random.default_rng(3)
    words = np.concatenate([np.tile(draw.integers(0, 3, 30), 8), draw.integers(0, 2, 300)])
    words = np.append(words, 99)
    index = periodic_runs.CommonWords(words, np.zeros(len(words), np.int64))
    a, b = draw.integers(0, len(words), (2, 5000))
    a, b = a[a != b], b[a != b]
    want = [next(k for k in range(len(words)) if max(i, j) + k == len(words) or words[i + k] != words[j + k]) for i, j in zip(a, b)]
    assert index.length(a, b).tolist() == want


def test_odd_texts(spark, table):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(1, None), (1, ""), (None, " \n"), (2, long), (3, "né  " * 12 + " x"), (3, "one")]
    found = sorted((r.doc_id or 0, len(r.text), len(r.runs)) for r in periodic_runs.find_runs(table(rows, SCHEMA)).collect())
    assert found == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, len(long), 0), (3, 3, 0), (3, 6, 1)]
    assert periodic_runs.find_runs(table([], SCHEMA)).collect() == []
