"""Packing of tokenized documents into training sequences of balanced attention cost."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import Vocabulary, default_tokenizer, encoder_of

CAPACITY = 4096
BLOCK = 256  # sequences that are filled together
LINEAR_COST = 4096  # cost of a token besides attention, in units of one attended pair
AT_ONCE = 1024  # texts that are Python strings together; a batch may hold all texts of a task
PIECES = "doc_id string, start long, ids binary, doc_tokens long, sequence_id long, offset long"
ARRAYS = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in PIECES.split(", ")])


def assign(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents of the given lengths.

    Documents go, longest first, to the sequence of lowest estimated cost, linear plus
    quadratic in the length of each piece, that has room for them. One that fits nowhere whole
    is cut to fill the sequences with most room. Sequences hold `capacity` tokens; what is left
    over fills shorter ones whose sizes are powers of two. All end up full.
    """
    total = sum(lengths)
    tail = total % capacity
    sizes = [capacity] * (total // capacity) + [1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1]
    room, cost, used = np.array(sizes), np.zeros(len(sizes)), np.zeros(len(sizes), np.int64)
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start, left = 0, lengths[doc]
        while left:
            fits = room >= left
            to = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            n = min(left, int(room[to]))
            pieces.append((doc, start, n, to, int(used[to])))
            room[to] -= n
            used[to] += n
            cost[to] += n * (LINEAR_COST + n)
            start, left = start + n, left - n
    return pieces


def _pack(rows: DataFrame, ids_of: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], capacity: int) -> DataFrame:
    """Pieces of the documents that ids_of finds in batches of rows, as lists of doc_id and of ids.

    Every task packs the documents that it reads, about BLOCK sequences at a time, so nothing is
    shuffled and memory is bounded. The end of a block's last document begins the next block, and
    only the last block of a task has sequences shorter than capacity.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        block: list[tuple[str | None, int, bytes, int]] = []  # doc_id, start, ids, tokens of the document
        tokens = 0

        def filled() -> pa.RecordBatch:
            nonlocal sequence
            rows = [
                (block[d][0], block[d][1] + start, block[d][2][4 * start : 4 * (start + n)], block[d][3], sequence + to, at)
                for d, start, n, to, at in assign([len(ids) // 4 for _, _, ids, _ in block], capacity)
            ]
            sequence += max((r[4] for r in rows), default=sequence) - sequence + 1
            return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), ARRAYS.types, strict=True)], schema=ARRAYS)

        for doc_ids, texts in ids_of(batches):
            for doc_id, ids in zip(doc_ids, texts, strict=True):
                count, start = len(ids) // 4, 0
                while tokens + count - start >= BLOCK * capacity:
                    end = start + BLOCK * capacity - tokens
                    block.append((doc_id, start, ids[4 * start : 4 * end], count))
                    yield filled()
                    block, tokens, start = [], 0, end
                if count > start:
                    block.append((doc_id, start, ids[4 * start :], count))
                    tokens += count - start
        if block:
            yield filled()

    # As text, large ids keep all digits beside a NULL one.
    pieces = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInArrow(fill, PIECES)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def pack(encoded: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents of encoded (doc_id, ids), each with its place in a sequence.

    ids are little-endian 32-bit integers; documents without ids have no piece.
    """
    return _pack(encoded.select("doc_id", "ids"), lambda batches: ((b["doc_id"].to_pylist(), b["ids"].to_pylist()) for b in batches), capacity)


def pack_texts(docs: DataFrame, tokenizer: str, end_token: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Encodes docs (doc_id, text), appends end_token to every document and packs them.

    Texts are encoded where they are packed, so that a task holds the ids of one block only.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))
    end = np.array([end_token], np.uint32)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = encoder_of(vocabulary.value)
        for rows in (b.slice(at, AT_ONCE) for b in batches for at in range(0, b.num_rows, AT_ONCE)):
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoder.encode(rows["text"].to_pylist()), strict=True):
                yield [doc_id], [np.append(ids, end).tobytes()]
        encoder.forget()

    return _pack(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), encoded, capacity)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """pieces with a length and a CRC-32 in place of the ids."""
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return piece_digests(pack_texts(docs, tokenizer or default_tokenizer()))
