"""Periodic runs against a search of every period from every word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quayside.llm import repetition


def runs_of(words):
    """(start, length, period) of all runs, by the definition."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        equal = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                stretch = words[start : i + q]
                if len(stretch) >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                    out.append((start, len(stretch), q))
                start = None
    return sorted(out, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, many of them repeated."""
    r, out = random.Random(3), []
    for _ in range(400):
        words = []
        while len(words) < r.choice([1, 20, 60, 200]):
            words += [r.choice("abcdefé"[: r.choice([2, 3, 7])]) for _ in range(r.randint(1, r.choice([3, 20])))] * r.randint(1, 7)
        out.append("".join(w + r.choice([" ", "  ", "\n", "\t"]) for w in words))
    return [*out, None, "", " ", "a", "a " * 5, "a " * 6, "a\xa0a " * 9, "x y " * 3000 + "z", ("one two " * 8 + "three ") * 5]


def test_runs_and_texts_equal_brute_force(spark, texts):
    rows = [(i, t, "runs") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r["doc_id"]: r for r in repetition.collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_of(words) if len(words) < 1000 else [(0, 6000, 2)]
        assert (got[i]["n_words"], [tuple(r) for r in got[i]["runs"]]) == (len(words), runs)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert got[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert repetition.collapse_runs(docs.limit(0)).count() == 0


def test_squared_differences_are_exact():
    r = np.random.default_rng(5)
    for size in (1, 2, 8, 64):
        blocks, windows = r.integers(0, 1000, (5, size)), r.integers(0, 1000, (5, 2 * size))
        want = [[((b - w[k : k + size]) ** 2).sum() for k in range(size)] for b, w in zip(blocks, windows, strict=True)]
        assert repetition.squared_differences(blocks, windows).tolist() == np.array(want).tolist()
