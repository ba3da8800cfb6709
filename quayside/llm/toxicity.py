"""Toxicity scores from a learned lexicon, misspelled terms included.

Terms are learned from labelled texts. An automaton, the lexicon's trie intersected with the
Levenshtein automata of its terms, finds them within one edit. A window around each hit tells
whether it stands in a quotation, and a logistic model weighs direct, quoted and misspelled hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_DOCS = 12_000  # labelled texts, of each class, that the lexicon and the model are fitted on
LEXICON_TERMS = 5_000
SURPRISE = 16.0  # a term must be e^16 times likelier under its own share of toxic texts
MISSPELT_FROM = 5  # letters of a term from which one edit is tolerated
WINDOW = 12  # runs of characters on either side of a hit in which quotation marks are looked for
AT_ONCE = 256  # texts whose words lie in memory together
REMEMBERED = 300_000  # runs without a term that a task keeps
OPENING, CLOSING = "\"“„«‘'", "\"”“»’'"
EDGES = re.compile(r"^\W+|[\W_]+$")
Hit = tuple[str, int]  # term, edits


class TermFinder:
    """Deterministic automaton that accepts all terms and, if long enough, those one edit away.

    A state is the set of positions (trie node, edits so far) that the letters read may have
    led to. States and their transitions are built when a word first needs them.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.hits: list[Hit | None] = []
        self.start = self._number({(0, 0)})

    def _number(self, positions: set[tuple[int, int]]) -> int:
        left_out = {(c, 1) for node, edits in positions if not edits for c in self.children[node].values()}
        state = frozenset(positions | left_out)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            ends = [(edits, self.term[node]) for node, edits in state if self.term[node]]
            best = min((e for e in ends if not e[0] or len(e[1]) >= MISSPELT_FROM), default=None)
            self.hits.append(best and (best[1], best[0]))
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:  # the letter is surplus, or stands for another one
                after |= {(node, 1), *((c, 1) for c in self.children[node].values())}
        self.steps[state][letter] = to = self._number(after) if after else -1
        return to

    def find(self, word: str) -> Hit | None:
        state = self.start
        for letter in word:
            to = self.steps[state].get(letter)
            state = self._step(state, letter) if to is None else to
            if state < 0:
                return None
        return self.hits[state]


class Scanner:
    """Counts the hits in texts, remembering which runs of characters hold no term."""

    def __init__(self, terms: list[str], ordinary: list[str] = ()):
        self.finder, self.ordinary, self.clean, self.found = TermFinder(terms), {*ordinary}, set(), {}

    def count(self, texts: pa.Array) -> list[list[float]]:
        """Per text: direct hits, quoted hits and direct misspelled ones, damped by a logarithm.

        Only AT_ONCE texts at a time become Python strings; a batch may hold all texts of a task.
        """
        return [c for at in range(0, len(texts), AT_ONCE) for c in self._count_all(texts.slice(at, AT_ONCE).to_pylist())]

    def _count_all(self, texts: list[str]) -> list[list[float]]:
        runs = [t.split() for t in texts]
        if len(self.clean) > REMEMBERED:
            self.clean.clear()
        for run in set(filterfalse(self.clean.__contains__, chain.from_iterable(runs))) - self.found.keys():
            parts = {EDGES.sub("", run.lower()), *re.split(r"\W+", run.lower())} - self.ordinary
            hits = [self.finder.find(part) for part in parts]
            if hit := min(filter(None, hits), key=lambda h: h[1], default=None):
                self.found[run] = hit
            else:
                self.clean.add(run)
        return [self._count(r) if not self.found.keys().isdisjoint(r) else [0.0] * 3 for r in runs]

    def _count(self, runs: list[str]) -> list[float]:
        counts = np.zeros(3)
        for i, run in enumerate(runs):
            if run in self.found:
                counts[1 if quoted(runs, i) else 2 if self.found[run][1] else 0] += 1
        return np.log1p(counts).tolist()


def quoted(runs: list[str], at: int) -> bool:
    """Whether quotation marks open at or before a run and close at or after it, within the window."""
    before, after = runs[max(0, at - WINDOW) : at + 1], runs[at : at + WINDOW + 1]
    opened = next((i for i, r in enumerate(reversed(before)) if r[0] in OPENING), None)
    closed = next((i for i, r in enumerate(after) if r.rstrip(".,;:!?")[-1:] in tuple(CLOSING)), None)
    if opened is None or closed is None:
        return False
    # marks that close between the opening one and the run end the quotation before it
    return not any(r.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for r in before[len(before) - 1 - opened : -1])


def learn_terms(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words of sample (text, toxic) whose texts are toxic too often for chance.

    Copies of a text would lend weight to all its words; texts that share the least hash of
    their words, under one of three hash functions, count once. Also returns the ordinary words
    that are one edit away from a term: they occur in texts that aren't toxic.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    docs = sample.select("toxic", words.alias("words"))
    for seed in (1, 2, 3):
        least = F.array_min(F.transform("words", lambda w, seed=seed: F.xxhash64(w, F.lit(seed))))
        docs = docs.withColumn("least", least).dropDuplicates(["least"]).drop("least")
    docs = docs.persist()
    totals = docs.agg(F.count("*"), F.sum("toxic")).first()
    if not totals[1] or totals[0] == totals[1]:
        return [], []
    share = totals[1] / totals[0]
    counts = docs.select("toxic", F.explode("words").alias("word")).where("word <> ''").groupBy("word")
    counts = counts.agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).withColumn("p", F.col("t") / F.col("n"))
    # Log-likelihood that the word's texts are toxic as often as all others.
    surprise = F.col("t") * F.log(F.col("p") / share) + F.when(
        F.col("p") < 1, (F.col("n") - F.col("t")) * F.log((1 - F.col("p")) / (1 - share))
    ).otherwise(0)
    terms = counts.where("p >= 0.8").withColumn("surprise", surprise).where(f"surprise > {SURPRISE}")
    found = [r[0] for r in terms.orderBy(F.desc("surprise"), "word").limit(LEXICON_TERMS).collect()]

    def near_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = TermFinder(found)
        for words in batches:
            yield words[[(hit := finder.find(w)) is not None and hit[1] > 0 for w in words["word"]]]

    ordinary = [r[0] for r in counts.where("t < n").select("word").mapInPandas(near_terms, "word string").collect()]
    docs.unpersist()
    return found, ordinary


def _counts(terms: list[str], ordinary: list[str]):
    @F.arrow_udf("array<double>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(terms, ordinary)
        for texts in batches:
            yield pa.array(scanner.count(texts), pa.list_(pa.float64()))

    return counts(F.coalesce("text", F.lit("")))


def in_held_out_fold(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of docs (doc_id, text).

    labels: (doc_id, toxic). Only labelled rows outside the held-out fold, a fifth of all ids,
    are learned from, at most TRAINING_DOCS of each class. NULL labels and labels without text
    are ignored; NULL and empty texts have no hits. Without labels of both classes every score
    is the share of toxic ones, or 0.
    """
    known = labels.where(~in_held_out_fold()).where("toxic IN (0, 1)").select("doc_id", "toxic")
    sampled = [known.where(f"toxic = {t}").orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCS) for t in (0, 1)]
    chosen = F.broadcast(sampled[0].union(sampled[1]).dropDuplicates(["doc_id"]))
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id").persist()
    terms, ordinary = learn_terms(sample)
    weights, bias = [0.0] * 3, -30.0
    if terms:
        rows = sample.select("toxic", _counts(terms, ordinary).alias("counts")).persist()
        # Toxic texts once more with their terms as if misspelled, so that those have a weight.
        disguised = rows.where("toxic = 1").select("toxic", F.expr("array(0D, counts[1], greatest(counts[0], counts[2]))"))
        train = rows.union(disguised).select(F.col("toxic").cast("double").alias("label"), array_to_vector("counts").alias("features"))
        model = LogisticRegression(regParam=1e-3, standardization=False).fit(train)
        weights, bias = model.coefficients.tolist(), float(model.intercept)
        rows.unpersist()
    else:
        share = sample.agg(F.avg("toxic")).first()[0]
        bias = float(np.log(share / (1 - share))) if share and share < 1 else 30.0 if share else bias
    sample.unpersist()
    counted = docs.select("doc_id", _counts(terms, ordinary).alias("counts"))
    total = sum((F.col("counts")[i] * w for i, w in enumerate(weights)), F.lit(bias))
    scored = counted.select("doc_id", in_held_out_fold().alias("held_out"), (1 / (1 + F.exp(-total))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return score(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
