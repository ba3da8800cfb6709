"""Balanced shards that keep linked documents together.

Labels spread over links: in every pass a document asks for the shard where most of its
neighbours are, and shards accept whole groups up to their quota. Groups that are turned away, and
documents without neighbours, fill what is free, one after another, so that only a group at the
border of two shards is cut. Quotas differ by one at most, so sizes are even after every pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored

PASSES = 5
NUMBERED_TOGETHER = 20_000  # rows that one window numbers, on average


def numbered(df: DataFrame, group: str, name: str, buckets: int) -> DataFrame:
    """df (doc_id, key, n, ...) with a gapless number from 0 within each group, and its `last`.

    n rows share a key; they get neighbouring numbers, up to `last`. Rows are numbered within
    buckets and the buckets' sizes are summed up, so no task holds a whole group. A very common key
    has buckets of its own, in each of which `last` is that of the bucket.
    """
    common = F.col("n") > NUMBERED_TOGETHER
    bucket = F.struct(
        F.pmod(F.xxhash64("key", F.when(F.col("key").isNull(), F.col("doc_id"))), F.lit(buckets)).alias("hash"),
        F.when(common, F.col("key")).alias("key"),
        F.when(common, F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / NUMBERED_TOGETHER))).alias("part"),
    )
    rows = df.withColumn("bucket", bucket)
    sizes = rows.groupBy(group, "bucket").agg(F.count("*").alias("size_"))
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("group_"), F.col("bucket").alias("bucket_"), F.coalesce(F.sum("size_").over(earlier), F.lit(0)).alias("start_"))
    order = Window.partitionBy(group, "bucket").orderBy("key", "doc_id")
    # The count up to the last row with an equal key.
    until = F.count("*").over(Window.partitionBy(group, "bucket").orderBy("key").rangeBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("within_", F.row_number().over(order) - 1).withColumn("until_", until - 1)
    same = (F.col(group) == F.col("group_")) & F.col("bucket").eqNullSafe(F.col("bucket_"))
    joined = rows.join(starts, same).withColumn(name, F.col("start_") + F.col("within_")).withColumn("last", F.col("start_") + F.col("until_"))
    return joined.drop("bucket", "start_", "within_", "until_", "group_", "bucket_")


def _by_capacity(position: str, capacity: list[int]):
    """The shard whose stretch of positions, one after the other, holds `position`."""
    shard, end = F.lit(len(capacity) - 1), sum(capacity)
    for s in range(len(capacity) - 1, 0, -1):
        end -= capacity[s]
        shard = F.when(F.col(position) < end, s - 1).otherwise(shard)
    return shard


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """docs (doc_id, key, ...) with shard and slot in place of key: documents with equal keys are linked.

    Numbers of documents per shard are at most one apart; slot numbers a shard's documents from
    0. A group larger than a shard fills several. Every row has a place of its own, also where
    doc_id is repeated or NULL; NULL keys have no links. Other columns are kept, but for those
    named shard and slot; as every pass writes them again, they should be few and short.
    """
    kept = F.struct(*(F.col(c) for c in docs.columns if c not in ("key", "shard", "slot"))).alias("row")
    n = docs.count()
    buckets = n // NUMBERED_TOGETHER + 1
    quota = [n // shards + (s < n % shards) for s in range(shards)]
    sizes = docs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    state = docs.select("doc_id", "key", kept, F.expr(f"int(pmod(xxhash64(doc_id), {shards}))").alias("shard")).join(sizes, "key", "left")
    split = None
    for _ in range(PASSES):
        votes = state.where("n > 1").groupBy("key", "shard").agg(F.count("*").alias("votes"))
        wanted = votes.groupBy("key").agg(F.max_by("shard", F.struct("votes", -F.col("shard"))).alias("want"))
        asking = state.join(wanted, "key", "left").na.fill({"want": -1})
        asking = stored(numbered(asking, "want", "place", buckets))
        limits = F.element_at(F.array(*map(F.lit, quota)), F.greatest("want", F.lit(0)) + 1)
        asking = asking.withColumn("accepted", (F.col("want") >= 0) & (F.col("last") < limits))
        taken = dict(asking.where("accepted").groupBy("want").count().collect())
        free = [q - taken.get(s, 0) for s, q in enumerate(quota)]
        rest = numbered(asking.where("NOT accepted").drop("last").withColumn("all_", F.lit(0)), "all_", "turn", buckets)
        moved = asking.where("accepted").selectExpr("doc_id", "key", "row", "n", "want AS shard")
        state = stored(moved.union(rest.select("doc_id", "key", "row", "n", _by_capacity("turn", free).alias("shard"))))
        before, split = split, state.where("n > 1").groupBy("key").agg(F.count_distinct("shard").alias("s")).agg(F.sum("s")).first()[0]
        if split == before:
            break
    return numbered(state, "shard", "slot", buckets).select("row.*", "shard", "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document; equal texts are linked and NULL counts as an empty text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("key"),
    )
    return balanced_shards(stored(rows)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
