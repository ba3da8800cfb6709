"""Joining a large, possibly skewed table to a per-key table without hot partitions.

Order tables are skewed by customer: a shared guest account can place a large share of all
orders, and NULL keys can be numerous. A plain shuffle join sends every row of one key to a
single task, so one task would read a third of the table. `attach_by_key` avoids that:

* NULL keys never match, so their rows are not grouped by key at all.
* Hot keys are found with a pre-aggregated count (map-side partial aggregation collapses each
  hot key to one row per task before the shuffle). A key is hot when it holds at least
  1 / `max_hot_keys` of the rows, so at most `max_hot_keys` keys qualify: that bound is what
  makes broadcasting their per-key rows safe. Hot rows take their values from that broadcast,
  inside the map stage.
* Every other row goes through an ordinary shuffle join on the key. Rows that do not need the
  join (hot and NULL keys) get a placeholder key built from their map partition index (stable
  across task retries), so they are hashed evenly over all reducers instead of piling up on
  the partition of one key, and an extra join condition stops a placeholder from matching.

The per-key table must hold at most one row per key (an aggregate or a distinct key list).
Keys are text, as all keys of the warehouse are; a key of another type is compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JOIN_KEY = "__jk"
_NEEDS_LOOKUP = "__lookup"
_HOT = "__hot"
_ROW_OVERHEAD = 32  # bytes that a broadcast key takes beside its text
RARE_KEY_BYTES = 32 << 20  # size up to which looked-up keys are broadcast
KEY_SLOTS = 1 << 21  # numbers of 64 bits, at most, that tell which keys can't be among others


def default_max_hot_keys(df: DataFrame) -> int:
    """Twice the shuffle partition count: a key above 1/(2P) of the rows would alone fill
    more than half of an average reducer."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2 * partitions, 16)


def key_counts(df: DataFrame, key: str, name: str = "n", *, with_null: bool = False) -> DataFrame:
    """Rows per non-NULL key value, aggregated map-side before the shuffle.

    With with_null, rows without a key are counted too, as those of the key NULL.
    """
    rows = df if with_null else df.where(F.col(key).isNotNull())
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def hot_keys(counts: DataFrame, key: str, n_col: str, max_hot_keys: int) -> DataFrame:
    """Keys holding at least 1/max_hot_keys of all counted rows; at most max_hot_keys rows.

    The total comes from a scalar subquery over the same aggregate, so no value is pulled to
    the driver and the exchange is reused.
    """
    total = counts.select(F.sum(n_col)).scalar()
    return counts.where(F.col(n_col) * F.lit(max_hot_keys) >= total).select(key)


def attach_by_key(
    rows: DataFrame,
    key: str,
    per_key: DataFrame,
    *,
    counts: DataFrame | None = None,
    count_col: str = "n",
    max_hot_keys: int | None = None,
) -> DataFrame:
    """Left-join `rows` to `per_key` (at most one row per key) on `key`, skew-safely.

    Returns every input row once, with the non-key columns of `per_key` attached (NULL when
    the key is NULL or has no per-key row). `counts` may pass an existing `key_counts` of
    `rows` to save one aggregation.
    """
    values = [c for c in per_key.columns if c != key]
    limit = max_hot_keys or default_max_hot_keys(rows)
    if counts is None:
        counts = key_counts(rows, key, count_col)
    hot = hot_keys(counts, key, count_col, limit)
    # At most `limit` rows: every hot key once, with its per-key values when it has any.
    hot_values = hot.join(per_key, key, "left").select(
        key, F.lit(True).alias(_HOT), *[F.col(c).alias(f"__hot_{c}") for c in values]
    )
    tagged = rows.join(F.broadcast(hot_values), key, "left")
    is_cold = F.col(key).isNotNull() & F.col(_HOT).isNull()
    # Rows that need no lookup get a placeholder key made from their map partition index, so
    # they spread over the reducers; the extra join condition keeps a placeholder that
    # happens to equal a real key from matching it. The per-key side joins on its own key
    # column, so a per-key table that is an aggregate by key keeps its partitioning and is
    # not shuffled a second time.
    placeholder = F.concat(F.lit("\u0000"), F.spark_partition_id().cast("string"))
    tagged = tagged.withColumn(_NEEDS_LOOKUP, is_cold).withColumn(
        _JOIN_KEY, F.when(F.col(_NEEDS_LOOKUP), F.col(key)).otherwise(placeholder)
    )
    cold_values = per_key.select(
        F.col(key).alias(f"{_JOIN_KEY}_r"), *[F.col(c).alias(f"__cold_{c}") for c in values]
    )
    condition = (F.col(_JOIN_KEY) == F.col(f"{_JOIN_KEY}_r")) & F.col(_NEEDS_LOOKUP)
    joined = tagged.join(cold_values, condition, "left")
    merged: list[Column] = [F.col(c) for c in rows.columns]
    merged += [F.coalesce(F.col(f"__hot_{c}"), F.col(f"__cold_{c}")).alias(c) for c in values]
    return joined.select(*merged)


def split_by_possible_key(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be one of `keys`, and those whose key surely is not, NULL included.

    Every key sets one of KEY_SLOTS x 64 bits by its hash. These bits are sent to the rows, so their
    size is bounded however many keys there are, and rows of other keys need no shuffle. Keys that
    share a bit with one of `keys` are possible ones too; so look the possible rows up exactly.
    """

    def place(df: DataFrame) -> DataFrame:
        hashed = F.xxhash64(F.col(key).cast("string"))
        places = {"__slot": F.pmod(F.shiftright(hashed, 6), F.lit(KEY_SLOTS)), "__bit": hashed.bitwiseAND(F.lit(63)).cast("int")}
        return df.withColumns(places)

    marked = place(keys.select(key).where(F.col(key).isNotNull()))
    bits = marked.groupBy("__slot").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits"))
    known = place(rows).join(F.broadcast(bits), "__slot", "left")
    possible = F.col(key).isNotNull() & (F.coalesce(F.getbit("__bits", F.col("__bit")), F.lit(0)) == 1)
    return known.where(possible).select(rows.columns), known.where(~possible).select(rows.columns)


def held_keys(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Those of the wanted, distinct keys that a table holds, each once.

    The table's keys pass by the wanted ones, which alone are kept in memory. So a task needs
    memory for its share of the wanted keys, however large the table is.
    """
    return table.select(key).join(wanted.select(key).hint("shuffle_hash"), key, "left_semi").distinct()


def with_key_match(
    rows: DataFrame,
    key: str,
    keys: DataFrame,
    flag: str,
    *,
    counts: DataFrame | None = None,
    max_hot_keys: int | None = None,
) -> DataFrame:
    """Add boolean `flag`: true when the row's key is one of `keys`, false when it is not,
    NULL when the row's key is NULL. `keys` is a one-column frame of candidate keys, which may
    be far more than those of the rows."""
    if counts is None:
        counts = key_counts(rows, key)
    present = held_keys(keys.select(F.col(keys.columns[0]).alias(key)), counts, key).withColumn(flag, F.lit(True))
    out = attach_by_key(rows, key, present, counts=counts, max_hot_keys=max_hot_keys)
    return out.withColumn(
        flag, F.when(F.col(key).isNotNull(), F.coalesce(F.col(flag), F.lit(False)))
    )


def computed_once(keys: DataFrame) -> DataFrame:
    """The rows of a small frame, computed now and kept for all later uses of it."""
    return keys.checkpoint() if keys.sparkSession.sparkContext.getCheckpointDir() else keys.localCheckpoint()


def are_few(keys: DataFrame, key: str) -> bool:
    """Whether distinct keys take at most RARE_KEY_BYTES, so that they can be sent to all rows."""
    size = keys.agg(F.sum(F.octet_length(key) + F.lit(_ROW_OVERHEAD))).first()[0] or 0
    return size <= RARE_KEY_BYTES


def with_rare_key_flag(rows: DataFrame, key: str, rare: DataFrame, flag: str) -> DataFrame:
    """Add boolean `flag`: whether the row's key is one of `rare`, distinct keys expected to be few.

    The keys are measured by a job of their own. Up to RARE_KEY_BYTES they are sent to the rows,
    which then need no shuffle; beyond that, the rows look them up with the skew-safe join. The
    keys are not cached, as a cached plan would outlive a change of the files that it reads.
    """
    rare = rare.select(key).where(F.col(key).isNotNull())
    if are_few(rare, key):
        found = rows.join(F.broadcast(rare.withColumn(flag, F.lit(True))), key, "left")
    else:
        found = with_key_match(rows, key, rare, flag)
    return found.select(*rows.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))
