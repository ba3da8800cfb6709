"""Periodic runs: stretches of a text in which the same few words come again and again.

A run has a smallest period q (words q apart are equal), at least four periods and six words, and
ends where the next word breaks the period. Block convolution finds them. At every dyadic scale B,
a text is cut into blocks of B words. A run whose period lies between B and 2B holds a whole block
and its next copy, one period on. The sums of squared differences between a block and the places
that follow are zero exactly at its copies. They are computed with a number-theoretic transform in
integers. Each distance found so is then extended to both sides as far as the period holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME, ROOT = 2013265921, 31  # 2 ** 27 divides PRIME - 1, enough for any text; ROOT generates all residues
MIN_WORDS, MIN_PERIODS = 6, 4
AT_ONCE = 1 << 22  # characters of texts that are searched together
CELLS = 1 << 21  # words that are transformed together
RUNS = "array<struct<start: long, length: long, period: long>>"


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1) modulo PRIME, n being a power of two."""
    out = np.ones(1, np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(base, len(out), PRIME) % PRIME])
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row, whose length is a power of two."""
    n = rows.shape[1]
    root = pow(ROOT, (PRIME - 1) // n, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = rows.reshape(len(rows), n, 1)  # row, place within a part, part
    while (half := out.shape[1] // 2) >= 1:
        # Part j of each step is the transform of what lies 2 * half apart, from place to place.
        even, odd = out[:, :half], out[:, half:]
        twist = odd * _power(pow(root, half, PRIME), out.shape[2])[None, None] % PRIME
        out = np.concatenate([even + twist, even - twist], axis=2) % PRIME
    out = out[:, 0]
    return out * pow(n, -1, PRIME) % PRIME if inverse else out


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Per row, the sum of squared differences between a block and each place of a window.

    Windows are twice as long as blocks. The sums are right modulo PRIME.
    """
    size = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, 0], turned[:, size + 1 :] = blocks[:, 0], blocks[:, :0:-1]
    products = transform(transform(windows) * transform(turned) % PRIME, inverse=True)[:, :size]
    squares = np.cumsum(np.pad(windows * windows % PRIME, ((0, 0), (1, 0))), axis=1)
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + squares[:, size : 2 * size] - squares[:, :size] - 2 * products) % PRIME


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs in texts that lie one after another.

    words: a number from 1 on for every word. ends: where each text ends.
    """
    total = len(words)
    starts = np.append(0, ends[:-1])
    end_of = np.repeat(ends, ends - starts)
    place = np.arange(total) - np.repeat(starts, ends - starts)
    order = words.argsort(kind="stable")
    again = np.full(total, total)  # distance to the same word's next place
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    padded = np.append(words, np.zeros(1, np.int64))
    found: set[tuple[int, int, int]] = set()
    reach = np.zeros(total, np.int64)  # the furthest end of runs found so far that begin here or before
    size, longest = 1, int((ends - starts).max(initial=0))
    while MIN_PERIODS * size <= longest:
        # A block can only come again in time if each of its words does, and copies inside a run
        # of a smaller period are copies by that period.
        block = (place % size == 0) & (again < 2 * size) & (np.arange(total) + 2 * size <= end_of) & (reach < np.arange(total) + 3 * size)
        at = np.flatnonzero(block)
        seeds = []
        for part in np.array_split(at, len(at) * size // CELLS + 1):
            windows = part[:, None] + size + np.arange(2 * size)
            windows = np.where(windows < end_of[part][:, None], padded[np.minimum(windows, total)], 0)
            row, distance = np.nonzero(squared_differences(words[part[:, None] + np.arange(size)], windows) == 0)
            seeds.append(np.stack([part[row], distance + size]))
        place_of, period = np.concatenate(seeds, axis=1)
        new = reach[place_of] < place_of + period + size
        found.update(_extend(words, starts, ends, place_of[new], period[new]))
        for start, end, _ in found:
            reach[start] = max(reach[start], end)
        reach = np.maximum.accumulate(reach)
        again = np.maximum(again, np.append(again[size:], np.full(min(size, total), total)))
        size *= 2
    return sorted(found, key=lambda r: (r[0], r[2]))


def _extend(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, period: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs around places that were seen to come again after a period."""
    text = ends.searchsorted(at, "right")
    order = np.lexsort((period, text))
    at, period, text = at[order], period[order], text[order]
    for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(text) | np.diff(period)) + 1):
        if not len(own):
            continue
        start, end, q = int(starts[text[own[0]]]), int(ends[text[own[0]]]), int(period[own[0]])
        breaks = np.flatnonzero(words[start : end - q] != words[start + q : end]) + start
        breaks = np.concatenate([[start - 1], breaks, [end - q]])
        after = np.unique(breaks.searchsorted(at[own]))
        first, last = breaks[after - 1] + 1, breaks[after] + q
        long_enough = last - first >= max(MIN_WORDS, MIN_PERIODS * q)
        yield from zip(first[long_enough].tolist(), last[long_enough].tolist(), [q] * int(long_enough.sum()))


def _search(texts: list[str]) -> Iterator[tuple[int, list[dict[str, int]], str]]:
    """Words, runs and text without repetitions of every text."""
    split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    strings = split.flatten()
    real = pc.not_equal(strings, "")
    ends = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))[split.offsets.to_numpy()[1:]]
    strings = strings.filter(real)
    words = strings.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    runs = find_runs(words, ends)
    kept = np.ones(len(words), bool)
    for start, end, period in runs:
        kept[start + period : end] = False
    starts = np.append(0, ends[:-1])
    first = np.searchsorted([r[0] for r in runs], np.append(starts, len(words)))
    for n, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        own = [{"start": s - start, "length": e - s, "period": q} for s, e, q in runs[first[n] : first[n + 1]]]
        left = strings[start:end]
        yield end - start, own, " ".join((left.filter(pa.array(kept[start:end])) if own else left).to_pylist())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text, and the text with one period left of each.

    docs: doc_id and text; other columns are ignored. Words are what white space of ASCII
    separates. Returns doc_id, n_words, runs (by start, then period; start counts words from 0) and
    text, its words joined by one space. A NULL or empty text has no words and no runs. Equal rows
    give equal results; rows are never moved.
    """

    @F.pandas_udf(f"n_words long, runs {RUNS}, text string")
    def collapsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, waiting, size = [], [], 0
            for n, text in enumerate(batch, 1):
                waiting.append(text)
                size += len(text)
                if size > AT_ONCE or n == len(batch):
                    rows += _search(waiting)
                    waiting, size = [], 0
            yield pd.DataFrame(rows, columns=["n_words", "runs", "text"])

    return docs.select("doc_id", collapsed(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")
