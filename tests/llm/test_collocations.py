"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quayside.llm import collocations


def brute_force(rows, least, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    frequent = {p: c for p, c in counts.items() if len(p) > 2 and c >= least}
    inside = {(p[0], *p[i:j]) for p, c in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if 0 < j - i < len(p) - 1 and counts[(p[0], *p[i:j])] <= c}
    ranked = {}
    for p, a in frequent.items():
        if p not in inside:
            n = total[p[0]]
            cuts = [(counts[p[:k]], counts[(p[0], *p[k:])], k) for k in range(2, len(p))]
            score, _, left, right = min((1000 * a * n // (l * r), k, l, r) for l, r, k in cuts)
            ranked.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right, n))
    return [
        (lang, rank, phrase.decode(), -a, left, right, n, -score)
        for lang, rows in ranked.items()
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:top], 1)
    ]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, of several languages, with repeated and odd ones."""
    r = random.Random(8)
    out = []
    for _ in range(500):
        words = [r.choice(["the", "The", "of", "é", "É", "a\x1cb", "\U0001f600", "￮", *"xyzw"]) for _ in range(r.randint(0, 60))]
        out.append(("".join(w + r.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for w in words), r.choice(["en", "en", "en", "de", None, "", "."])))
    out += [("one common line of many words\n" * 40, "en")] * 30
    return [*out, (None, "en"), ("", None), (" ", "fr"), (".", "fr"), ("word", "fr"), ("in a row " * 4000, "long")]


def test_phrases_equal_brute_force(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(t, l, 1, "w") for t, l in rows], "text string, lang string, count int, words string").repartition(5)
    for least, top, at_once in ((3, 40, 1 << 22), (20, 2000, 500)):
        monkeypatch.setattr(collocations, "AT_ONCE", at_once)
        got = [tuple(r) for r in collocations.collocations(docs, least, top).collect()]
        assert sorted(got) == sorted(brute_force(rows, least, top))
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    counts = {("en",): 9 * 10**14 + 7, ("en", "a"): 10**13 + 1, ("en", "b"): 3 * 10**12 + 1, ("en", "a", "b"): 2 * 10**12 + 3}
    table = spark.createDataFrame([(list(w), c) for w, c in counts.items()], "words array<string>, count long")
    monkeypatch.setattr(collocations, "count_phrases", lambda docs, least: table)
    a, left, right, n = (counts[k] for k in (("en", "a", "b"), ("en", "a"), ("en", "b"), ("en",)))
    assert collocations.collocations(table).first()["score"] == 1000 * a * n // (left * right)
