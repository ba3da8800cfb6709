"""Removal of passages that repeat within or across documents.

A passage repeats if a window of consecutive words starts at two places. Only places that share
an anchor can hold equal windows: the smallest hash of any eight consecutive words in the
window. Stretches of text around one anchor form a reference shard. A suffix automaton of the
shard's variants gives, for the words streamed through it, how long a match ends at each word
and how often it occurs; matches as long as the window are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import stored

WINDOW = 35
ANCHOR = 8  # words whose hash may anchor a window
MARKED = 62  # windows of one run, each of which has a bit of a long
LARGEST_SHARD = 500  # variants around one anchor; windows of larger shards are counted one by one

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTERS = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


class Hasher:
    """Hashes of many stretches of one sequence, from sums over its prefixes modulo 2^64."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def stretches(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(values) >= len(self.powers):
            steps = np.ones((2, 2 * len(values) + 1), np.uint64)
            steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
            self.powers, self.inverses = np.cumprod(steps, axis=1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.powers[: len(values)])])
        h = (sums[end] - sums[start]) * self.inverses[start]
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(32))

    def words(self, text: str) -> np.ndarray:
        """Hashes of the words between ASCII white space."""
        letters = np.frombuffer(text.encode(), np.uint8)
        space = np.concatenate([[True], SPACE[letters], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        return self.stretches(LETTERS[letters], edges[::2], edges[1::2])

    def runs(self, words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
        """Runs of up to MARKED windows with one anchor: hash of the anchor, hash of all words, start and windows."""
        n = len(words) - window + 1
        if n < 1:
            return (words[:0], words[:0], np.empty(0, np.int64), np.empty(0, np.int64))
        width = min(ANCHOR, window)
        first = np.arange(len(words) - width + 1)
        anchors = self.stretches(words, first, first + width)
        least = np.lib.stride_tricks.sliding_window_view(anchors, window - width + 1).argmin(axis=1) + np.arange(n)
        new, place = np.concatenate([[True], least[1:] != least[:-1]]), np.arange(n)
        new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % MARKED == 0
        start = np.flatnonzero(new)
        count = np.diff(np.append(start, n))
        return anchors[least[start]], self.stretches(words, start, start + count + window - 1), start, count


class SuffixAutomaton:
    """All substrings of the sequences added, with the number of places where each ends."""

    def __init__(self):
        self.after: list[dict] = [{}]
        self.link, self.length, self.places = [-1], [0], [0]

    def _state(self, after: dict, link: int, length: int) -> int:
        self.after.append(after)
        self.link.append(link)
        self.length.append(length)
        self.places.append(0)
        return len(self.link) - 1

    def _split(self, p: int, q: int, word) -> int:
        """A state for the matches of q that continue p; longer ones stay in q."""
        after, link, length = self.after, self.link, self.length
        if length[p] + 1 == length[q]:
            return q
        clone = self._state(dict(after[q]), link[q], length[p] + 1)
        link[q] = clone
        while p >= 0 and after[p].get(word) == q:
            after[p][word] = clone
            p = link[p]
        return clone

    def add(self, words: list, times: int = 1) -> list[int]:
        """Adds a sequence that occurs `times` times; returns the state after each word."""
        last, states = 0, []
        after, link = self.after, self.link
        for word in words:
            p, q = last, after[last].get(word)
            if q is not None:
                last = self._split(p, q, word)
            else:
                last = self._state({}, 0, self.length[p] + 1)
                while p >= 0 and word not in after[p]:
                    after[p][word] = last
                    p = link[p]
                if p >= 0:
                    link[last] = self._split(p, after[p][word], word)
            self.places[last] += times
            states.append(last)
        return states

    def finish(self) -> None:
        """Counts the places of every match at its own suffixes too."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]


def repeated_windows(variants: list[tuple[list, int]], window: int) -> list[int]:
    """Per variant (words, occurrences), bit i tells whether its window i starts at two places."""
    shard = SuffixAutomaton()
    ends = [shard.add(words, times)[window - 1 :] for words, times in variants]
    shard.finish()
    masks = []
    for states in ends:
        mask = 0
        for i, state in enumerate(states):
            while shard.length[shard.link[state]] >= window:
                state = shard.link[state]
            mask |= (shard.places[state] > 1) << i
        masks.append(mask)
    return masks


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, mask): bit i of mask marks the window from word start + i as repeated.

    docs: (doc_id, text) with unique doc_id. Windows of the same document count too.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            found = [hasher.runs(hasher.words(t), window) for t in batch["text"]]
            if found:
                anchor, variant, start, count = (np.concatenate(c) for c in zip(*found, strict=True))
                ids = np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found])
                yield pd.DataFrame(
                    {"anchor": _signed(anchor), "variant": _signed(variant), "doc_id": ids, "start": start, "windows": count}
                )

    texts = docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text")
    every = texts.mapInPandas(runs, "anchor long, variant long, doc_id long, start int, windows int")
    variants = every.groupBy("anchor", "variant").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "start", "windows")).alias("at")
    )
    shards = variants.groupBy("anchor").agg(F.count("*").alias("size"), F.sum("times").alias("places")).where("places > 1")
    shared = stored(variants.join(shards, "anchor").select("anchor", "variant", "times", "size", "at.*"))
    # Variants that occur twice repeat as a whole; the others repeat where they match one another.
    whole = shared.where("times > 1").selectExpr("anchor", "variant", "shiftleft(1L, windows) - 1 AS mask")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                words = hasher.words(text)
                for w in wanted:
                    start, n = w["start"], w["windows"]
                    if w["size"] <= LARGEST_SHARD:
                        short = words[start : start + n + window - 1].astype("<u4").tobytes()
                        rows.append((w["anchor"], w["variant"], w["times"], 0, short))
                    else:
                        first = np.arange(start, start + n)
                        each = _signed(hasher.stretches(words, first, first + window)).tolist()
                        rows += [(h, w["variant"], w["times"], i, None) for i, h in enumerate(each)]
            yield pd.DataFrame(rows, columns=["anchor", "variant", "times", "i", "words"])

    wanted = shared.where("size > 1").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "variant", "times", "size", "start", "windows")).alias("wanted")
    )
    pieces = stored(
        texts.join(wanted, "doc_id").select("text", "wanted").mapInPandas(cut, "anchor long, variant long, times long, i int, words binary")
    )

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(b["anchor"], b["variant"], b["times"], b["words"], strict=True))
        done = []
        for anchor, shard in groupby(rows, key=lambda r: r[0]):
            shard = [*shard]
            masks = repeated_windows([(np.frombuffer(w, "<u4").tolist(), int(n)) for _, _, n, w in shard], window)
            done += [(anchor, r[1], m) for r, m in zip(shard, masks, strict=True) if m and r[2] == 1]
            if len(done) > 10_000:
                yield pd.DataFrame(done, columns=["anchor", "variant", "mask"])
                done = []
        yield pd.DataFrame(done, columns=["anchor", "variant", "mask"])

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = pieces.where("words IS NOT NULL").repartition(tasks, "anchor").sortWithinPartitions("anchor")
    matched = sharded.mapInPandas(match, "anchor long, variant long, mask long")
    # In large shards the anchor is the hash of one whole window.
    single = pieces.where("words IS NULL")
    twice = single.groupBy("anchor").agg(F.sum("times").alias("places")).where("places > 1").select("anchor")
    counted = single.where("times = 1").join(twice, "anchor").groupBy("variant").agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("mask"))
    masks = whole.select("variant", "mask").union(matched.select("variant", "mask")).union(counted)
    return every.join(masks, "variant").select("doc_id", "start", "mask")


def remove_repeats(docs: DataFrame, window: int = WINDOW, keep_spacing: bool = False) -> DataFrame:
    """docs (doc_id, text, ...) without the words that any repeated window covers.

    Words lie between ASCII white space and keep their form. All occurrences go, the first one
    too, and windows are judged on the given texts. text holds the words left, joined by single
    spaces; with keep_spacing, a text that loses nothing stays as it is. Adds n_words, the words
    before, and n_removed. NULL texts have no words and become empty, or stay NULL with
    keep_spacing. doc_id must be unique; texts without one are neither searched nor changed. Other columns
    are kept, but for those named n_words and n_removed.
    """

    @F.pandas_udf("text string, n_words long, n_removed long")
    def strip(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, repeats, strict=True):
            words = (text or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            for r in found if found is not None else ():
                at = r["start"] + np.flatnonzero(np.array([r["mask"]]).view(np.uint8).repeat(8) >> np.tile(np.arange(8), 8) & 1)
                gone[at] += 1
                gone[np.minimum(at + window, len(words))] -= 1
            keep = np.cumsum(gone[:-1]) == 0
            removed = len(words) - int(keep.sum())
            kept = text if keep_spacing and not removed else b" ".join([w for w, k in zip(words, keep.tolist(), strict=True) if k]).decode()
            rows.append((kept, len(words), removed))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    repeats = find_repeats(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "mask")).alias("repeats_"))
    docs = docs.drop("n_words", "n_removed")
    # Taken for deterministic, it would run a second time, in Python processes of its own, for a filter on its result.
    strip = strip.asNondeterministic()
    done = docs.join(repeats, "doc_id", "left").withColumn("stripped_", strip("text", "repeats_"))
    others = [c for c in docs.columns if c != "text"]
    return done.select(*others, "stripped_.*")


def stripped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and digest of every document without repeated passages."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
