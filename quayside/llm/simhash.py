"""Near-duplicate texts by SimHash.

Fingerprints are compared by the generalised pigeonhole principle. The 64 bits are split into
parts, each with a threshold of its own; the thresholds sum to the maximum distance less the
number of parts, plus one. Two fingerprints within the maximum distance then differ, in at
least one part, by no more than that part's threshold. Bits that tend to agree share a part,
which keeps the other parts selective, and dynamic programming gives each part the threshold
that minimises the estimated work. The plan decides only how fast links are found, never
which.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import connected_components, spanning_links
from quayside.llm.storage import stored

BITS = 64
PLANNING_SAMPLE = 20_000  # fingerprints on which the work of a plan is estimated
PROBE_COST = 40.0  # work of one more row to shuffle, in comparisons of two fingerprints


def simhash(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the shingles of a text, repeats included.

    A-Z are lower-cased; words are separated by ASCII white space. A text of fewer words than
    a shingle is one shingle; NULL and texts without words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle)), strict=False)] or [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    # Eight one-byte counters fit into a 64-bit integer, so up to 255 rows are summed at once.
    counters = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view("<u8")
    sums = np.add.reduceat(counters, np.arange(0, len(counters), 255), axis=0).view(np.uint8)
    majority = 2 * sums.reshape(-1, BITS).sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, bits): the SimHash of every text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"))


@dataclass(frozen=True)
class Part:
    mask: int  # the bits of this part
    flips: tuple[int, ...]  # differences within the part's threshold, 0 first


def plan_parts(sample: np.ndarray, total: int, max_distance: int) -> list[Part]:
    """Parts and thresholds with the least estimated work for `total` fingerprints."""
    best_cost, best = np.inf, []
    sample = sample.view(np.uint64)
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0) if len(bits) else 0
    spread = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(spread, spread)
    draw = np.random.default_rng(7).integers(0, max(len(sample), 1), (2, 200_000))
    apart = sample[draw[0]] ^ sample[draw[1]] if len(sample) else np.empty(0, np.uint64)
    apart = apart[apart != 0]
    for count in range(2, max_distance + 2):
        groups, free = [], set(range(BITS))
        for k in range(count):
            group = [min(free)]
            free.remove(group[0])
            while len(group) < (BITS + k) // count:
                group.append(max(free, key=lambda b: alike[b, group].sum()))
                free.remove(group[-1])
            groups.append(group)
        masks = [sum(1 << b for b in g) for g in groups]
        # choices[s]: least cost of the parts so far with thresholds summing to s
        choices = {0: (0.0, ())}
        for mask, group in zip(masks, groups, strict=True):
            near = np.bitwise_count(apart & np.uint64(mask))
            step: dict[int, tuple[float, tuple]] = {}
            for spent, (cost, chosen) in choices.items():
                for t in range(-1, max_distance):
                    balls = [comb(len(group), d) for d in range(t + 1)]
                    if sum(balls) > 1000:
                        break
                    pairs = max((near <= t).mean() if len(near) else 0, sum(balls) / 2 ** len(group))
                    work = total * PROBE_COST * (sum(balls) + 1) + pairs * total**2 / 2 if t >= 0 else 0
                    option = (cost + work, (*chosen, t))
                    step[spent + t] = min(step.get(spent + t, option), option)
            choices = step
        cost, thresholds = choices.get(max_distance - count + 1, (np.inf, ()))
        if cost < best_cost:
            best_cost = cost
            best = [
                Part(m, tuple(sum(1 << b for b in c) for d in range(t + 1) for c in combinations(g, d)))
                for m, g, t in zip(masks, groups, thresholds, strict=True)
                if t >= 0
            ]
    return best


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _compare(max_distance: int):
    """Links among rows sorted by (part, key), where equal keys mark candidates."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            yield from _complete(held, batch)
        if held:
            yield _links(pd.concat(held), max_distance)

    def _complete(held: list[pd.DataFrame], batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Compares all groups that the batch completes and holds back the last one."""
        if batch.empty:
            return
        last = (batch["part"] == batch["part"].iloc[-1]) & (batch["key"] == batch["key"].iloc[-1])
        begun = held and (held[-1]["part"].iloc[-1], held[-1]["key"].iloc[-1])
        if last.all() and (not held or begun == (batch["part"].iloc[0], batch["key"].iloc[0])):
            held.append(batch)
            return
        whole = pd.concat([*held, batch[~last]])
        held[:] = [batch[last]]
        yield _links(whole, max_distance)

    return compare


def _links(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    part, key, probe = (rows[c].to_numpy() for c in ("part", "key", "probe"))
    bits, node = rows["bits"].to_numpy().view(np.uint64), rows["node"].to_numpy()
    nodes, place = np.unique(node, return_inverse=True)
    found_a, found_b, at, step = [], [], np.arange(len(rows)), 0
    while True:  # compare each row with the next, the one after that, ... of the same group
        step += 1
        at = at[at + step < len(rows)]
        at = at[(key[at] == key[at + step]) & (part[at] == part[at + step])]
        if not len(at):
            break
        near = at[
            ~(probe[at] & probe[at + step])
            & (np.bitwise_count(bits[at] ^ bits[at + step]) <= max_distance)
            & (node[at] != node[at + step])
        ]
        found_a.append(place[near])
        found_b.append(place[near + step])
        if step % 64 == 0:  # a dense group must not pile up all its pairs
            a, b = np.concatenate(found_a), np.concatenate(found_b)
            kept = spanning_links(a, b, len(nodes))
            found_a, found_b = [a[kept]], [b[kept]]
    if not found_a:
        return pd.DataFrame({"a": node[:0], "b": node[:0]})
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    kept = spanning_links(a, b, len(nodes))
    return pd.DataFrame({"a": nodes[a[kept]], "b": nodes[b[kept]]})


def link_fingerprints(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that connect the same nodes as all pairs within max_distance bits do.

    distinct: (bits, node), each fingerprint once. A task holds the fingerprints that agree in
    one part, 40 bytes each.
    """
    spark = distinct.sparkSession
    distinct = distinct.where("node IS NOT NULL")
    sample = [r[0] for r in distinct.select("bits").orderBy(F.xxhash64("bits")).limit(PLANNING_SAMPLE).collect()]
    parts = plan_parts(np.array(sample, np.int64), distinct.count(), max_distance)
    flips = [(i, _signed(p.mask), _signed(f), f != 0) for i, p in enumerate(parts) for f in p.flips]
    probes = F.broadcast(spark.createDataFrame(flips, "part int, mask long, flip long, probe boolean"))
    rows = distinct.withColumn("one", F.lit(1)).join(probes.withColumn("one", F.lit(1)), "one")
    keyed = rows.select("part", F.expr("(bits & mask) ^ flip").alias("key"), "probe", "bits", "node")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        keyed.repartition(n, "part", "key")
        .sortWithinPartitions("part", "key")
        .mapInPandas(_compare(max_distance), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs (doc_id, text).

    Texts are linked if their fingerprints differ in at most max_distance bits; component_id is
    the smallest doc_id reachable over links. Texts without words share fingerprint 0 and so a
    component. Other columns are ignored; rows with equal doc_id each give a row, and so do rows
    without one, which never name a component.
    """
    prints = stored(fingerprints(docs, shingle))
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    component = connected_components(link_fingerprints(distinct, max_distance))
    of_bits = distinct.join(component, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    hexed = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return prints.join(of_bits, "bits").select("doc_id", hexed, "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
