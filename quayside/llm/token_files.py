"""Training sequences in Arrow files that can be mapped into memory.

The ids of all documents, each followed by an end token, stand one after another in the order of
doc_id. They are cut into sequences of equal length. A file is an Arrow IPC file; its batches have
two columns of fixed-size lists, so that any sequence is found by arithmetic and read without
copying or parsing: `ids`, the narrowest unsigned integers that hold the vocabulary, and `mask`,
one bit for each, which is false for the padding after the last token of a file.

The end token's id can also occur inside a text. So a second Arrow file beside it, whose name ends
with .docs, lists doc_id and n_tokens of the documents in the same order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.bpe import Encoder, Vocabulary, byte_letters, default_tokenizer, encoder_of
from quayside.llm.storage import shared_folder, stored
from quayside.llm.warc import open_path

LENGTH = 2048  # tokens of a sequence
TOGETHER = 256  # sequences of a batch; all batches of a file but the last have as many
FILES = "path string, partition int, n_tokens long"


class LibraryEncoder(Encoder):
    """Encodes with the tokenizers library and keeps the ids of runs and words.

    Texts are taken apart here and the library's model encodes their words, which takes half the
    time. Only the library knows which characters after U+024F it takes for letters, so it gets
    the runs that hold any as they are.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        self.library = Tokenizer.from_str(vocabulary.text_of_file)
        self.library.no_truncation()
        self.library.no_padding()
        self.letters = dict(enumerate(byte_letters()))

    def _apart(self, run: str) -> list[str]:
        return [run] if _is_rare(run) else super()._apart(run)

    def _merge(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        tokenize, letters = self.library.model.tokenize, self.letters
        ids = [
            self.library.encode(w, add_special_tokens=False).ids
            if _is_rare(w)
            else [t.id for t in tokenize(w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(letters))]
            for w in words
        ]
        return words, np.array([*chain.from_iterable(ids)], np.uint32), np.array([*map(len, ids)], np.int64)


def _is_rare(run: str) -> bool:
    return not run.isascii() and max(run) > "\u024f"


class SequenceWriter:
    """One file of sequences, and beside it the doc_id values that belong to it."""

    def __init__(self, path: str, length: int, kind: np.dtype):
        self.length, self.kind, self.n_tokens = length, kind, 0
        self.waiting, self.n_waiting = [], 0  # ids of less than a batch
        system, at = open_path(path)
        system.create_dir(at.rpartition("/")[0], recursive=True)
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.docs_schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
        self.outputs = [system.open_output_stream(at), system.open_output_stream(f"{at}.docs")]
        self.sequences = pa.ipc.new_file(self.outputs[0], self.schema)
        self.docs = pa.ipc.new_file(self.outputs[1], self.docs_schema)

    def add(self, doc_ids: list[int | None], documents: Iterable[np.ndarray]) -> None:
        sizes = []
        for ids in documents:
            sizes.append(len(ids))
            self._wait(ids.astype(self.kind))
            if self.n_waiting >= TOGETHER * self.length:
                self._write(TOGETHER * self.length)
        self.n_tokens += sum(sizes)
        self.docs.write_batch(pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64())], schema=self.docs_schema))

    def _wait(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)

    def _write(self, size: int, padding: int = 0) -> None:
        """Writes batches of size tokens; what is left over goes on waiting."""
        ids = np.concatenate(self.waiting)
        whole = len(ids) - len(ids) % size
        for start in range(0, whole, size):
            mask = np.arange(size) < size - padding
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (ids[start : start + size], mask)]
            self.sequences.write_batch(pa.record_batch(lists, schema=self.schema))
        self.waiting, self.n_waiting = [], 0
        self._wait(ids[whole:])

    def close(self) -> int:
        """Pads and writes the last sequences; returns the number of tokens."""
        padding = -self.n_waiting % self.length
        self._wait(np.zeros(padding, self.kind))
        if self.n_waiting:
            self._write(self.n_waiting, padding)
        for part in (self.sequences, self.docs, *self.outputs):
            part.close()
        return self.n_tokens


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end_token: int = 1, length: int = LENGTH) -> DataFrame:
    """Encodes docs (doc_id, text) into files of folder; returns these (path, partition, n_tokens).

    Partitions are in the order of doc_id, NULL first; rows of one doc_id are in no fixed order.
    A NULL text counts as empty. tokenizer: path of a file of the tokenizers library, read by the
    driver. Only files of tasks that succeeded are listed.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer))
    end = np.array([end_token], np.uint32)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, file = TaskContext.get(), None
        encoder = encoder_of(vocabulary.value, LibraryEncoder)
        kind = np.min_scalar_type(len(vocabulary.value.tokens) - 1)
        path = f"{folder}/{task.partitionId():05d}-{task.taskAttemptId()}.arrow"
        for batch in batches:
            file = file or SequenceWriter(path, length, kind)
            ids = [None if i is None else int(i) for i in batch["doc_id"]]
            file.add(ids, (np.append(i, end) for i in encoder.encode(batch["text"].tolist())))
        if file:
            yield pd.DataFrame({"path": [path], "partition": [task.partitionId()], "n_tokens": [file.close()]})

    # As text, large ids keep all digits beside a NULL one.
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange(F.asc_nulls_first("doc_id")).sortWithinPartitions(F.asc_nulls_first("doc_id"))
    return stored(rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(write, FILES))


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """A file of sequences or of doc_id values. On a local disk it is mapped, not read."""
    system, at = open_path(path)
    return pa.ipc.open_file(pa.memory_map(at) if isinstance(system, LocalFileSystem) else system.open_input_file(at))


def sequence(file: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """Ids and mask of one sequence of a file, as views of its memory."""
    batch = file.get_batch(number // TOGETHER)
    ids, mask = (batch.column(c)[number % TOGETHER].values for c in ("ids", "mask"))
    return ids.to_numpy(), mask


def _documents(path: str, start: int) -> Iterator[pd.DataFrame]:
    """doc_id, start, n_tokens and ids_crc32 of the documents of a file, which begins at start."""
    docs, sequences = open_file(f"{path}.docs").read_all(), open_file(path)
    sizes = docs["n_tokens"].to_numpy()
    starts, names = start + sizes.cumsum() - sizes, docs["doc_id"].to_pylist()
    doc, left, crc = 0, int(sizes[0]), 0
    for n in range(sequences.num_record_batches):
        ids, rows, at = sequences.get_batch(n).column("ids").flatten().to_numpy().astype("<u4"), [], 0
        while doc < len(sizes) and at + left <= len(ids):
            rows.append((names[doc], int(starts[doc]), int(sizes[doc]), zlib.crc32(ids[at : at + left], crc)))
            doc, at, crc = doc + 1, at + left, 0
            left = int(sizes[doc]) if doc < len(sizes) else 0
        if doc < len(sizes):
            crc, left = zlib.crc32(ids[at:], crc), left - len(ids) + at
        yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"], dtype=object)


def read_documents(files: DataFrame) -> DataFrame:
    """Documents found in files: doc_id, start (tokens before it in all files), n_tokens, ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                yield from _documents(path, start)

    # One row per file, so this window is small.
    before = F.sum("n_tokens").over(Window.orderBy("partition")) - F.col("n_tokens")
    placed = files.select("path", before.alias("start"))
    return placed.repartition(max(files.count(), 1), "path").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token files in the shared folder and lists what is found there."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_documents(write_sequences(docs, shared_folder(spark), tokenizer or default_tokenizer()))
