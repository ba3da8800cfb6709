"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors are projected onto many random lines. Two vectors collide on a line if the second lies
in a window centred on the first; close vectors collide on nearly all lines, others on few.
Pairs with enough collisions are verified by their cosine. The sorted first line, under a wider
window, limits which vectors are compared at all.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import connected_components, spanning_links
from quayside.llm.storage import stored

LINES = 16
WINDOW = 2.0  # half the window's width in standard deviations of a pair at the least cosine
FIRST_WINDOW = 6.0  # the same for the first line: about 2 pairs in 10^9 fall outside
RECALL = 0.99999  # share of pairs at the least cosine that must pass the count
BLOCK = 1500  # vectors of a slab that a task compares with another block


def collisions_needed(lines: int = LINES, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count that a pair at the least cosine reaches with probability `recall`."""
    p = erf(window / sqrt(2))
    reach, need = 0.0, lines + 1
    while reach < recall:
        need -= 1
        reach += comb(lines, need) * p**need * (1 - p) ** (lines - need)
    return need


def _compare(min_cosine: float, half_width: float):
    """Links between the vectors of one cell: two blocks of a slab, or of neighbouring ones."""
    need = collisions_needed()

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("node")  # the same result whatever order rows arrive in
        sides = [cell[cell["side"] != s] for s in (1, 0)]  # side 2: a block against itself
        left, right = (np.stack(s["lines"]) if len(s) else np.empty((0, LINES)) for s in sides)
        count = np.zeros((len(left), len(right)), np.uint8)
        for line in range(LINES) if len(left) and len(right) else ():
            count += np.abs(left[:, line, None] - right[None, :, line]) <= half_width
        a, b = np.nonzero(count >= need)
        nodes, copies = ([s[c].to_numpy() for s in sides] for c in ("node", "copies"))
        once = (nodes[0][a] < nodes[1][b]) | ((cell["side"].iloc[0] != 2) & (nodes[0][a] != nodes[1][b]))
        a, b = a[once], b[once]
        unit = [np.stack(s["unit"]) if len(a) else None for s in sides]
        near = np.concatenate(
            [np.einsum("ij,ij->i", unit[0][a[i : i + 50_000]], unit[1][b[i : i + 50_000]]) for i in range(0, len(a), 50_000)] or [[]]
        )
        a, b = a[near >= min_cosine], b[near >= min_cosine]
        ids, place = np.unique(np.concatenate([nodes[0][a], nodes[1][b]]), return_inverse=True)
        a_at, b_at = place[: len(a)], place[len(a) :]
        links = np.bincount(a_at, copies[1][b], len(ids)) + np.bincount(b_at, copies[0][a], len(ids))
        kept = spanning_links(a_at, b_at, len(ids))
        counted = pd.DataFrame({"node": ids, "n_links": links.astype(np.int64), "other": None})
        linked = pd.DataFrame({"node": ids[a_at[kept]], "n_links": 0, "other": ids[b_at[kept]]})
        return pd.concat([counted, linked]).astype({"other": "Int64"})

    return compare


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of vectors (vec_id, embedding, label).

    Vectors with equal labels and a cosine of at least min_cosine are linked. n_links counts a
    vector's links, component_id is the smallest vec_id reachable over them, and kept marks the
    vector of that id. Vectors that are NULL, of length zero or with NULL, infinite or undefined
    components, and those with a NULL label, have no links. Vectors of different dimensions
    must not share a label. Equal vectors are compared once and count as many times as they
    occur. Other columns are ignored.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    rows = vectors.select("vec_id", "label", values.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"))
    largest = F.array_max(F.transform("embedding", F.abs))
    rows = rows.withColumn("usable", F.col("usable") & F.coalesce(largest > 0, F.lit(False)))
    scaled = F.transform("embedding", lambda x: x / largest)  # squares of tiny or huge values keep their digits
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    groups = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    units = groups.withColumn("scaled", scaled).withColumn("unit", F.transform("scaled", lambda x: x / length))

    # A pair at the least cosine is this far apart on a random line, in standard deviations.
    spread = sqrt(2 - 2 * min_cosine)

    @F.pandas_udf("array<double>")
    def project(unit: pd.Series) -> pd.Series:
        directions = {}
        for n in unit.map(len).unique():
            directions[n] = np.random.default_rng(11).standard_normal((n, LINES))
        return unit.map(lambda u: u @ directions[len(u)])

    # Spark must not evaluate the projection again in every expression that uses it.
    lines = stored(units.select("label", "node", "copies", "unit", project("unit").alias("lines")))
    slabs = lines.withColumn("slab", F.floor(F.col("lines")[0] / (FIRST_WINDOW * spread)))
    sizes = slabs.groupBy("label", "slab").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    above = sizes.select("label", (F.col("slab") - 1).alias("slab"), F.col("blocks").alias("above"))
    below = sizes.select("label", (F.col("slab") + 1).alias("slab"), F.col("blocks").alias("below"))
    sizes = sizes.join(above, ["label", "slab"], "left").join(below, ["label", "slab"], "left").na.fill(0)
    blocked = slabs.join(sizes, ["label", "slab"]).withColumn("block", F.expr("int(pmod(xxhash64(node), blocks))"))
    # Cells (slab, block, upper slab?, other block) that a vector takes part in, and on which side.
    cells = F.expr(
        """flatten(array(
            transform(sequence(0, blocks - 1), o -> struct(slab AS s, least(o, block) AS i, 0 AS up, greatest(o, block) AS j,
                CASE WHEN o = block THEN 2 WHEN block < o THEN 0 ELSE 1 END AS side)),
            transform(filter(sequence(0, above), o -> o < above), o -> struct(slab AS s, block AS i, 1 AS up, o AS j, 0 AS side)),
            transform(filter(sequence(0, below), o -> o < below), o -> struct(slab - 1 AS s, o AS i, 1 AS up, block AS j, 1 AS side))
        ))"""
    )
    dealt = blocked.select("label", "node", "copies", "unit", "lines", F.explode(cells).alias("c"))
    dealt = dealt.select("label", "node", "copies", "unit", "lines", "c.*")
    found = stored(
        dealt.groupBy("label", "s", "i", "up", "j").applyInPandas(
            _compare(min_cosine, WINDOW * spread), "node long, n_links long, other long"
        )
    )
    component = connected_components(found.where("other IS NOT NULL").selectExpr("node AS a", "other AS b"))
    links = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    result = groups.join(links, "node", "left").join(component, "node", "left")
    result = result.select(
        F.col("label"),
        F.col("embedding"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    alone = rows.where("NOT usable").selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")
    every = rows.where("usable").join(result, ["label", "embedding"]).select("vec_id", "n_links", "component_id").union(alone)
    return every.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
